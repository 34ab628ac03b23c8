"""Decode, resize and encode images stored in a binary column.

Spark's image data source only reads files, so the four UDFs in ``java/`` apply the same codec,
``javax.imageio``, to columns. Pixel data therefore stays in the JVM. The UDFs are compiled on first use
by the Janino compiler bundled with Spark; there is nothing to build or install.

An image is a struct of its source ``format``, ``width``, ``height`` and ``pixels``: 8-bit RGB in row, column,
channel order. Greyscale and palette images are expanded to RGB, alpha is dropped and no colour profile is applied.
Images over 33 million pixels store the encoded ``file`` instead, which is decoded in strips on demand.
"""

from __future__ import annotations

import threading
import weakref
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.runtime import publish_archive

RESIZE_METHODS = ("nearest", "bicubic")
IMAGE_FORMATS = ("jpeg", "png")

# Start and end markers of JPEG and PNG files.
_FORMAT_MARKERS = ((b"\xff\xd8", b"\xff\xd9"), (b"\x89PNG", b"IEND"))

_IMAGE = "struct<format:string,width:int,height:int,pixels:binary,file:binary>"
_RETURN_TYPES = {
    "Decode": _IMAGE,
    "Resize": _IMAGE,
    "Encode": "binary",
    "ChannelMeans": "struct<mean_r:double,mean_g:double,mean_b:double>",
}

_install_lock = threading.Lock()
_compiled: weakref.WeakKeyDictionary[SparkContext, dict] = weakref.WeakKeyDictionary()
_sessions_with_functions: set[str] = set()


def with_image(df: DataFrame, content: Column | str = "content") -> DataFrame:
    """Add a decoded ``image`` column, which is null unless the content is a complete, decodable JPEG or PNG file.

    Also registers the UDFs that the other functions in this module need in the session.
    """
    _register_udfs(df.sparkSession)
    # The generator blocks predicate pushdown, so filtering on the image does not decode it again.
    return df.withColumn("image", F.explode(F.array(_call_udf("Decode", content))))


def resize(
    image: Column | str,
    width: Column | int,
    height: Column | int,
    method: str = "nearest",
) -> Column:
    """Resize the image to the given dimensions without preserving its aspect ratio."""
    if method not in RESIZE_METHODS:
        raise ValueError(f"method must be one of {RESIZE_METHODS}, not {method!r}")
    return _call_udf("Resize", image, F.lit(width), F.lit(height), F.lit(method))


def encode(image: Column | str, image_format: Column | str) -> Column:
    """Encode the image as ``jpeg`` or ``png`` bytes."""
    return _call_udf("Encode", image, F.lit(image_format))


def channel_means(
    image: Column, width: Column | None = None, height: Column | None = None
) -> Column:
    """Return a struct of ``mean_r``, ``mean_g`` and ``mean_b`` for the whole image or a top-left crop."""
    width = image["width"] if width is None else width
    height = image["height"] if height is None else height
    return _call_udf("ChannelMeans", image, width, height)


def pixel_value(image: Column, row: int, column: int, channel: int) -> Column:
    """Return the 8-bit value at the given zero-based row, column and channel."""
    offset = (image["width"] * row + column) * 3 + channel
    return F.conv(F.hex(F.substring(image["pixels"], offset + 1, 1)), 16, 10).cast(
        "int"
    )


def has_image_signature(content: Column) -> Column:
    """Check whether the content starts with JPEG or PNG magic bytes."""
    is_jpeg, is_png = (
        F.startswith(content, F.lit(start)) for start, _ in _FORMAT_MARKERS
    )
    return is_jpeg | is_png


def bytes_look_intact(content: bytes | None) -> bool:
    """Check for start and end markers without decoding. Intact images always pass; truncated files and HTML fail."""
    return content is not None and any(
        content.startswith(start) and end in content for start, end in _FORMAT_MARKERS
    )


def looks_intact(content: Column) -> Column:
    """Apply the ``bytes_look_intact`` check to a binary column."""
    is_jpeg, is_png = (
        F.startswith(content, F.lit(start)) & F.contains(content, F.lit(end))
        for start, end in _FORMAT_MARKERS
    )
    return is_jpeg | is_png


def _call_udf(name: str, *cols: Column | str) -> Column:
    return F.call_udf(_sql_name(name), *cols)


def _sql_name(name: str) -> str:
    return f"shardlearn_{name.lower()}"


def _register_udfs(spark: SparkSession) -> None:
    session_id = spark._jsparkSession.sessionUUID()
    with _install_lock:
        if session_id in _sessions_with_functions:
            return
        if spark.sparkContext not in _compiled:
            _compiled[spark.sparkContext] = _compile_and_ship(spark)
        for name, java_udf in _compiled[spark.sparkContext].items():
            return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                _RETURN_TYPES[name]
            )
            spark._jsparkSession.udf().register(_sql_name(name), java_udf, return_type)
        _sessions_with_functions.add(session_id)


def _compile_and_ship(spark: SparkSession) -> dict:
    """Compile the Java UDFs, distribute them to the executors as a JAR and return an instance of each by name."""
    classes, loader = {}, None
    for name in ("Strips", *_RETURN_TYPES):
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.setParentClassLoader(loader)
        compiler.cook(
            (resources.files(__package__) / "java" / f"{name}.java").read_text()
        )
        loader = compiler.getClassLoader()
        for class_name, bytecode in compiler.getBytecodes().items():
            classes[class_name.replace(".", "/") + ".class"] = bytes(bytecode)
    spark._jsc.addJar(publish_archive(spark, "shardlearn-images.jar", classes))
    return {
        name: loader.loadClass(f"shardlearn.images.{name}").newInstance()
        for name in _RETURN_TYPES
    }
