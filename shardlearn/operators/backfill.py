"""Fill each class's quota from its download queue without making unnecessary requests.

A class is fetched in waves, each sized to the number of images it still needs. A class with many broken
links needs many small waves, and one Spark job per wave would take far longer than the downloads. Instead, each
*pass* selects the next batch from the queue of every incomplete class, and the fetcher processes it in
order, stopping once enough responses may be images. Spark then decodes the responses and commits the
attempts to a log. Classes still below quota continue in the next pass with a larger batch.

The responses a fetcher counts as successes are a superset of the valid images, so it never requests a photo that
sequential fetching would have skipped.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.operators.downloads import NO_URL, OK, has_url, verify_responses
from shardlearn.operators.sampling import PHOTO_KEY, Quotas, build_download_queue
from shardlearn.operators.skew import skew_aware_join
from shardlearn.runtime import materialize
from shardlearn.sources.fetchers import Fetcher
from shardlearn.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Outcomes a caller can assign in advance; photos with either outcome are not requested.
STORED = "stored"
EXCLUDED = "excluded"

# Initial and maximum number of extra photos per class in a batch, beyond the remaining quota.
FIRST_SPARES = 128
MAX_SPARES = 65_536

_REQUEST = [*PHOTO_KEY, "url"]
_LOG_SCHEMA = (
    "landmark_id bigint, id string, url string, quota int, attempt_order bigint, outcome string, status int, "
    "width int, height int, body binary, run string, requested boolean"
)


def counts_towards_quota() -> Column:
    """Return whether a logged attempt counts towards its class's quota."""
    return F.col("outcome").isin(OK, STORED)


def plan_attempts(
    photos: DataFrame, quotas: Quotas, known_outcomes: DataFrame | None = None
) -> DataFrame:
    """Build the queue for ``fill_quotas``. ``known_outcomes`` lists photos already ``STORED`` or ``EXCLUDED``."""
    if known_outcomes is None:
        return build_download_queue(photos, quotas).withColumn(
            "settled", F.lit(None).cast("string")
        )
    return build_download_queue(
        photos.join(known_outcomes.select(*PHOTO_KEY, "settled"), PHOTO_KEY, "left"),
        quotas,
        _is_excluded(),
    )


def fill_quotas(queue: DataFrame, fetcher: Fetcher, log_dir: str) -> DataFrame:
    """Process each class's queue until ``quota`` photos succeed or the queue is exhausted, and return all attempts.

    Each attempt has the photo's queue columns, ``outcome`` and ``status``. Successful downloads also have
    ``body``, ``width`` and ``height``.

    Requests committed to the log by earlier runs are never repeated; their logged responses are reused.
    Nothing else carries over, so only the current queue determines which photos are stored or excluded.
    """
    attempt_log = VersionedTable(queue.sparkSession, log_dir, _LOG_SCHEMA)
    if not attempt_log.exists():
        return _run_download_passes(queue, fetcher, attempt_log)
    responses = (
        attempt_log.read()
        .filter("requested")
        .drop("quota", "attempt_order", "run", "requested")
    )
    resumed_queue = queue.join(responses.select(*_REQUEST, "outcome"), _REQUEST, "left")
    resumed_queue = materialize(
        resumed_queue.withColumn("settled", F.coalesce("settled", "outcome")).drop(
            "outcome"
        )
    )
    attempts = _run_download_passes(resumed_queue, fetcher, attempt_log)
    is_request = ~F.col("outcome").isin(STORED, EXCLUDED, NO_URL)
    responses = attempt_log.read().filter("requested").select(*responses.columns)
    with_responses = (
        attempts.filter(is_request)
        .select(*_REQUEST, "quota", "attempt_order")
        .join(responses, _REQUEST)
    )
    return attempts.filter(~is_request).unionByName(with_responses)


def with_shortfalls(classes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add each class's attempt count (``n_tried``), success count (``n_kept``) and remaining quota (``lacking``)."""
    progress = attempts.groupBy("landmark_id").agg(
        F.count("*").alias("n_tried"),
        F.count_if(counts_towards_quota()).alias("n_kept"),
    )
    class_counts = classes.join(progress, "landmark_id", "left").fillna(
        0, ["n_tried", "n_kept"]
    )
    return class_counts.withColumn("lacking", F.col("quota") - F.col("n_kept"))


def with_waves(attempts: DataFrame) -> DataFrame:
    """Add each attempt's ``wave`` number: 0 for sampled photos, 1 and up for backups.

    Waves are derived from the positions of a class's successes, of which there are at most ``quota``. Wave size is
    constant between consecutive successes, so it is enough to fold over the prior successes and the attempt itself.
    """

    def advance_wave(state: Column, position: Column) -> Column:
        n_waves = F.greatest(
            F.lit(0), F.ceil((position - state["end"]) / state["width"])
        )
        return _wave_state(
            state["wave"] + n_waves,
            state["end"] + n_waves * state["width"],
            state["width"] - 1,
        )

    successes = attempts.filter(counts_towards_quota()).groupBy("landmark_id")
    successes = successes.agg(
        F.sort_array(F.collect_list("attempt_order")).alias("successes")
    )
    joined = skew_aware_join(
        attempts, successes, ["landmark_id"], salt_by="id", how="left"
    )
    prior_successes = F.filter(
        F.coalesce("successes", F.array()),
        lambda position: position < F.col("attempt_order"),
    )
    initial_state = _wave_state(F.lit(0), F.col("quota"), F.col("quota"))
    final_state = F.aggregate(
        F.array_append(prior_successes, F.col("attempt_order")),
        initial_state,
        advance_wave,
    )
    return joined.withColumn("wave", final_state["wave"].cast("int")).drop("successes")


def _wave_state(wave: Column, end: Column, width: Column) -> Column:
    """Build a struct of the wave number, its last position and the next wave's size assuming no more successes."""
    fields = {"wave": wave, "end": end, "width": width}
    return F.struct(
        *[value.cast("bigint").alias(name) for name, value in fields.items()]
    )


def _run_download_passes(
    queue: DataFrame, fetcher: Fetcher, attempt_log: VersionedTable
) -> DataFrame:
    """Run download passes, committing each to the log, and return this run's attempts."""
    run_id = F.lit(uuid.uuid4().hex)
    n_spares = FIRST_SPARES
    classes = materialize(
        queue.groupBy("landmark_id", "quota").agg(F.count("*").alias("n_queued"))
    )
    pending = queue.withColumns({"n_tried": F.lit(0), "lacking": F.col("quota")})
    while True:
        log.info("Fetching with up to %d spare photos per class", n_spares)
        attempt_log.append(
            _run_pass(_select_next_batch(pending, n_spares), fetcher).withColumn(
                "run", run_id
            )
        )
        run_attempts = (
            attempt_log.read().filter(F.col("run") == run_id).drop("run", "requested")
        )
        incomplete = with_shortfalls(classes, run_attempts).filter(
            "lacking > 0 AND n_tried < n_queued"
        )
        incomplete = materialize(incomplete.select("landmark_id", "n_tried", "lacking"))
        if incomplete.isEmpty():
            return run_attempts
        pending = skew_aware_join(queue, incomplete, ["landmark_id"], salt_by="id")
        n_spares = min(32 * n_spares, MAX_SPARES)


def _is_excluded() -> Column:
    return F.col("settled").eqNullSafe(EXCLUDED)


def _select_next_batch(pending: DataFrame, n_spares: int) -> DataFrame:
    in_batch = (F.col("attempt_order") - F.col("n_tried")).between(
        1, F.col("lacking") + n_spares
    )
    known_outcome = F.coalesce("settled", F.when(~has_url(), NO_URL)).alias("settled")
    is_downloaded = F.col("settled").isin(STORED, OK).eqNullSafe(True).alias("is_held")
    return pending.filter(in_batch).select(
        *_REQUEST, "quota", "attempt_order", "lacking", known_outcome, is_downloaded
    )


def _run_pass(stretch: DataFrame, fetcher: Fetcher) -> DataFrame:
    outcome_columns = {
        "outcome": F.coalesce("settled", "outcome"),
        "requested": F.col("settled").isNull(),
    }
    return verify_responses(fetcher.fetch_until_enough(stretch)).withColumns(
        outcome_columns
    )
