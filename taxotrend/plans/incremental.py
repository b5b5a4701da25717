"""Update a warehouse incrementally without reloading its archive.

Changes propagate from corrections to facts or adjustments, then to daily totals, then to baselines
and scores. Each table records the last source version it processed, and a refresh applies only the
changes since that version. Jobs are therefore idempotent and can resume after stopping between any
two tables. A table is rebuilt if its source has since been overwritten. Correction logs and feed
loads may be batched arbitrarily and arrive out of order.
"""

from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.joins import materialise_with_join_hint
from taxotrend.core.scratch import cached, checkpoint
from taxotrend.operators import corrections, rollup, scoring, taxonomy
from taxotrend.operators.validation import fact_digest, validate
from taxotrend.plans import detect, ingest
from taxotrend.rules import BY_HOUSE, POOLED, ScoringRule
from taxotrend.schemas import DAILY_KEY, FACT_COLUMNS, LEVELS
from taxotrend.sources.versioned import REMOVED, CommitMetadata, VersionedTable
from taxotrend.sources.warehouse import Warehouse


def merge_corrections(
    warehouse: Warehouse, log: DataFrame, compact: bool = False
) -> None:
    """Merge the latest correction per id into the validated table as an insert, update or delete.

    This is merge-on-read: the write cost depends only on the log size, but every later read needs
    a join. Set ``compact`` to rewrite the whole table and remove that overhead.
    """

    def to_validated_changes(latest: DataFrame) -> DataFrame:
        return validate(latest.select(*FACT_COLUMNS, F.col("withdrawn").alias(REMOVED)))

    warehouse.validated.require()
    _upsert_latest_corrections(warehouse, log)
    warehouse.validated.follow(warehouse.corrections, to_validated_changes)
    if compact:
        warehouse.validated.compact()


def correct_totals(warehouse: Warehouse, archive: DataFrame, log: DataFrame) -> None:
    """Apply corrections to daily totals that were built from an external archive.

    ``archive`` holds validated facts. It is scanned for corrected ids but never copied or modified.
    """
    warehouse.daily.require()
    if warehouse.validated.version():
        raise ValueError(
            "This warehouse holds its own facts; merge the corrections into those"
        )
    _upsert_latest_corrections(warehouse, log)
    warehouse.adjustments.follow(
        warehouse.corrections, partial(corrections.adjustments, archive)
    )
    refresh_daily(warehouse)


def read_current_facts(
    warehouse: Warehouse, archive: DataFrame | None = None
) -> DataFrame:
    """Read the daily totals' source facts: the corrected archive (stored or given) and the feed."""
    facts = warehouse.validated.read() if archive is None else archive
    if archive is not None and warehouse.corrections.version():
        facts = corrections.apply_corrections(archive, warehouse.corrections.read())
    if warehouse.feed.version():
        facts = facts.union(warehouse.feed.read().select(*facts.columns))
    return facts


def split_by_arrival(deliveries: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into batches of equal arrival-time span that can be committed separately."""
    received_at = F.col("received_at")
    earliest, latest = deliveries.agg(F.min(received_at), F.max(received_at)).first()
    if earliest is None:
        return []
    batch_starts = (
        earliest + (latest - earliest) * i // num_batches for i in range(num_batches)
    )
    start_filters = [
        received_at >= F.lit(start.isoformat()).cast("timestamp_ntz")
        for start in batch_starts
    ]
    return [
        deliveries.filter(current_filter & ~next_filter)
        for current_filter, next_filter in pairwise([*start_filters, F.lit(False)])
    ]


def append_feed(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert a batch of delivered facts into the feed table and refresh the daily totals.

    Facts are deduplicated within and across batches, so each is counted once.
    """
    facts = (
        deliveries.select(*FACT_COLUMNS).distinct().withColumn("digest", fact_digest())
    )
    warehouse.feed.upsert(validate(facts))
    refresh_daily(warehouse)


def refresh(warehouse: Warehouse) -> None:
    """Refresh the daily totals and any existing baselines, scores and summaries."""
    refresh_daily(warehouse)
    if warehouse.baselines.version():
        refresh_baselines(warehouse)
    for variant in (BY_HOUSE, POOLED):
        if warehouse.scores(variant).version():
            rule = refresh_scores(warehouse, variant)
            detect.write_summary(warehouse, detect.read_scores(warehouse, rule), rule)


def refresh_daily(warehouse: Warehouse) -> None:
    """Apply pending archive and feed changes to the daily totals."""
    applied_versions = warehouse.daily.marks()
    sources = {"adjustments": warehouse.adjustments, "feed": warehouse.feed}
    if warehouse.validated.version():
        if "validated" not in applied_versions and warehouse.daily.version():
            raise ValueError(
                "The daily totals are not those of the validated table; rebuild them"
            )
        sources = {"validated": warehouse.validated, "feed": warehouse.feed}
        if not all(
            table.remembers(applied_versions[name])
            for name, table in sources.items()
            if name in applied_versions
        ):
            ingest.build_daily(warehouse)
            applied_versions = warehouse.daily.marks()

    for name, source in sources.items():
        since = applied_versions.get(name, 0)
        until = source.version()
        if since < until:
            diff_dfs = source.difference(since, until)
            if name != "adjustments":
                diff_dfs = [
                    rollup.aggregate_by_code(facts, ["date", "house"])
                    for facts in diff_dfs
                ]
            add_totals(
                warehouse.daily,
                corrections.compute_daily_deltas(*diff_dfs),
                {name: until},
            )


def add_totals(table: VersionedTable, deltas: DataFrame, marks: CommitMetadata) -> None:
    """Apply deltas to the stored daily totals, deleting groups whose row count drops to zero."""
    with cached(deltas):
        totals = deltas
        if table.version():
            existing = table.read(matching=deltas.select(*DAILY_KEY))
            totals = corrections.apply_deltas(existing, deltas)
        table.upsert(
            rollup.to_storage_schema(totals).withColumn(
                REMOVED, F.col("row_count") == 0
            ),
            marks,
        )


def refresh_day_activity(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the day activity table, recomputing only changed dates where possible."""
    daily, days = warehouse.daily, warehouse.days
    since = days.marks().get("daily", 0)
    until = daily.require()
    if not daily.remembers(since):
        days.overwrite(
            scoring.compute_day_activity(detect.read_levels(warehouse)),
            {"daily": until},
        )
    elif since < until:
        changed_dates = checkpoint(
            daily.keys_changed_since(since, until).select("date").distinct()
        )
        activity = scoring.compute_day_activity(
            detect.read_levels(warehouse, matching=changed_dates)
        )
        days.upsert(
            _build_replacement_upsert(changed_dates, activity), {"daily": until}
        )
    return days.read()


def refresh_scores(
    warehouse: Warehouse, variant: ScoringRule = BY_HOUSE
) -> ScoringRule:
    """Recompute a variant's scores for every series affected by changes to the daily totals.

    Uses and returns the rule recorded in the table's commit metadata.
    """
    table = warehouse.scores(variant)
    since, (rule,) = _read_lineage(table)
    until = warehouse.daily.require()
    if not warehouse.daily.remembers(since):
        detect.store_scores(warehouse, rule)
    elif since < until:
        series, counts = _find_affected_series(warehouse, rule, since, until)
        scores = _build_replacement_upsert(
            series, detect.build_score_rows(counts, rule)
        )
        table.upsert(scores, detect.origin(until, [rule]))
    return rule


def refresh_baselines(warehouse: Warehouse) -> None:
    """Recompute the stored baseline of every series affected by changes to the daily totals."""
    since, rules = _read_lineage(warehouse.baselines)
    until = warehouse.daily.require()
    if not warehouse.daily.remembers(since):
        detect.store_baselines(warehouse, rules)
    elif since < until:
        upsert_dfs = []
        for rule in rules:
            series, counts = _find_affected_series(warehouse, rule, since, until)
            keys = detect.with_variant_key(series, rule)
            upsert_dfs.append(
                _build_replacement_upsert(
                    keys, detect.build_baseline_rows(counts, rule)
                )
            )
        baselines = reduce(DataFrame.unionByName, upsert_dfs)
        warehouse.baselines.upsert(baselines, detect.origin(until, rules))


def merge_edition(warehouse: Warehouse, headings: DataFrame) -> DataFrame:
    """Upsert a headings edition into the lookup table and return each code's change status.

    Codes dropped from the edition are soft-deleted: they keep their label and are marked ``retired``.
    """
    lookup = warehouse.lookup
    new_labels = taxonomy.edition_labels(headings)
    old_labels = (
        lookup.read().filter(~F.col("retired"))
        if lookup.version()
        else new_labels.limit(0)
    )
    changes = checkpoint(taxonomy.edition_changes(old_labels, new_labels))
    is_retired = F.col("status") == "retired"
    label = F.when(is_retired, F.col("old_label")).otherwise(F.col("new_label"))
    changed_codes = changes.filter(F.col("status") != "unchanged")
    lookup.upsert(
        changed_codes.select("tid", label.alias("label"), is_retired.alias("retired"))
    )
    return changes


def _upsert_latest_corrections(warehouse: Warehouse, log: DataFrame) -> None:
    """Upsert the latest correction per id, so a late-arriving older entry cannot overwrite it."""
    table = warehouse.corrections
    if table.version():
        log = log.unionByName(table.read(matching=log.select("id")))
    table.upsert(corrections.get_latest_corrections(log).drop("change_count"))


def _read_lineage(table: VersionedTable) -> tuple[int, list[ScoringRule]]:
    """Return the daily totals version and the scoring rules that a table was computed from."""
    table.require()
    metadata = table.marks()
    return metadata["daily"], [ScoringRule(**fields) for fields in metadata["rules"]]


def _find_affected_series(
    warehouse: Warehouse, rule: ScoringRule, since: int, until: int
) -> tuple[DataFrame, DataFrame]:
    """Return the series affected between two daily table versions, and their current observations.

    A series is affected if its totals changed or, for per-house rules, if it has a count on a day
    that became active or inactive as a result. No other totals are shuffled or materialised.
    """
    read_daily = partial(detect.read_levels, warehouse)
    changed_keys = warehouse.daily.keys_changed_since(since, until).filter(
        F.col("level").isin(*LEVELS)
    )
    series = changed_keys.select(*rule.series)
    if rule.per_house:
        activity = refresh_day_activity(warehouse)
        changed_dates = checkpoint(changed_keys.select("date").distinct())
        previous_activity = scoring.compute_day_activity(
            read_daily(since, changed_dates)
        )
        activity_changes = checkpoint(
            corrections.find_activity_changes(
                previous_activity, activity.join(changed_dates, "date", "left_semi")
            )
        )
        series = series.union(read_daily(until, activity_changes).select(*rule.series))
    series = checkpoint(series.distinct())
    totals = read_daily(until, series)
    if rule.per_house:
        active_days = materialise_with_join_hint(
            activity.filter("is_active").select("level", "date")
        )
        totals = totals.dropna(subset=["house"]).join(
            active_days, active_days.columns, "left_semi"
        )
    return series, totals.select(*DAILY_KEY, F.col("total_count").alias("count"))


def _build_replacement_upsert(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Build an upsert that replaces all rows for ``keys``, deleting keys with no new rows."""
    tombstones = keys.withColumn(REMOVED, F.lit(True))
    return rows.withColumn(REMOVED, F.lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )
