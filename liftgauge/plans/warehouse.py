"""Warehouse jobs: ingest the sources, build and test the models, and run the end-to-end weekly refresh.

A store is a directory of Parquet tables. Its raw tables are ``events``, ``categories``, ``provinces``, ``holidays`` and
``trends``. Its models ``event_facts``, ``significance_report`` and ``guardrail_report`` are written as a release, with
snapshots of the small raw tables, and published in the catalog together with three views. A store accepts both CSV
files and Parquet deliveries. Every step is safe to rerun after an interruption.
"""

import itertools
import logging
import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from liftgauge.functions.clickstream import (
    ACTION_SCHEMA,
    DAY_MS,
    EVENT_KEY,
    event_id,
    is_treatment,
    utc_date,
)
from liftgauge.functions.statistics import SRM_CRITICAL_VALUE, SRM_PASS, SRM_WARNING
from liftgauge.operators.events import (
    EVENT_COLUMNS,
    STORED_EVENT_SCHEMA,
    assign_categories,
    build_fallback_categories,
    flag_context_days,
    get_holiday_dates,
    load_events,
    prepare_events,
)
from liftgauge.operators.key_filters import build_key_filter
from liftgauge.operators.models import (
    DEFAULT_TREND_SCORE,
    FACT_INPUT_COLUMNS,
    build_facts,
    build_facts_by_day,
    add_session_metrics,
)
from liftgauge.operators.planning import plan_from_store
from liftgauge.operators.readouts import (
    compare_arms,
    compute_arm_metrics,
    compute_guardrails,
    compute_srm,
    build_user_bitmaps,
)
from liftgauge.operators.sessions import SESSION_GAP_MS
from liftgauge.plans.assertions import (
    MODEL_KEYS,
    find_tables,
    key_tests,
    repeated_values,
    tested_value,
)
from liftgauge.plans.day_tables import live_folders, read_days
from liftgauge.plans.deletion_requests import refuse_if_erasing, without_erased_users
from liftgauge.plans.incremental import (
    SEEN_EVENT_SCHEMA,
    SESSION_LOG_SCHEMA,
    append_new_rows,
    current_rows,
    merge_into_sessions,
    read_log,
)
from liftgauge.releases import (
    Release,
    live_release,
    next_release,
    point_table,
    point_view,
    replace_table,
    serve_release,
    table_properties,
)
from liftgauge.sources.action_files import parse_integer, parse_lines
from liftgauge.sources.context_feeds import load_holidays, load_trends
from liftgauge.streaming.loads import follow_action_files
from liftgauge.workspace import (
    PARQUET_COMPRESSION_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    list_committed_partitions,
    list_matching_paths,
    new_output_path,
    sized_tasks,
    write_scratch,
)

logger = logging.getLogger(__name__)

WRITE_MODES = {
    "events": "append",
    "categories": "replace",
    "provinces": "replace",
    "holidays": "replace",
    "trends": "replace",
}

# Columns that the models require from each raw table.
RAW_COLUMNS = {
    "events": FACT_INPUT_COLUMNS,
    "provinces": ["province", "income_index"],
    "holidays": ["holiday_date", "english_name"],
    "trends": ["province", "keyword", "trend_score"],
}

MODEL_KINDS = {
    "user_cohorts": "view",
    "context_signals": "view",
    "event_facts": "table",
    "significance_report": "table",
    "guardrail_report": "table",
    "srm_check": "view",
}

LAYERS = {
    "raw": list(WRITE_MODES),
    "staging": ["user_cohorts", "context_signals"],
    "marts": ["event_facts", "significance_report", "guardrail_report"],
    "checks": ["srm_check"],
}

# Release tables that are also exposed as serving views, which switch together atomically. ``arm_users`` holds the
# users of each date and arm as bitmaps, and ``event_dates`` the dates that have events.
SERVED_TABLES = [
    "event_facts",
    "significance_report",
    "guardrail_report",
    "arm_users",
    "event_dates",
]

# Source table for each raw dimension table. These don't grow with traffic.
CONTEXT_SOURCES = {
    "categories": "category_tree",
    "provinces": "province_income",
    "holidays": "holiday_calendar",
    "trends": "search_trends",
}

# Every patch adds files to a date partition, so the partition is fully rebuilt after this many.
MAX_PATCHES = 10

# The catalog stores persistent views as SQL text, so these are the SQL equivalents of ``build_cohorts``,
# ``build_signals`` and ``compute_srm_from_bitmaps``.
VIEWS = {
    "user_cohorts": """
        select user_id, if(md5(string(user_id)) >= '8', 'treatment', 'control') as experiment_variant,
            first_seen_at, province
        from (
            select user_id, timestamp_micros(try_multiply(min(timestamp_ms), 1000)) as first_seen_at,
                try_mod(user_id, (select count(*) from {provinces})) as province_no
            from {events} group by user_id
        )
        join (select province, row_number() over (order by province) - 1 as province_no from {provinces})
            using (province_no)
    """,
    "context_signals": f"""
        select signal_date, province, keyword, income_index, int(holiday_date is not null) as is_holiday, holiday_name,
            coalesce(best_score, {DEFAULT_TREND_SCORE}) as trend_score, double(is_holiday) as holiday_score,
            trend_score / 100 as trend_score_normalized, income_index as income_index_normalized
        from (
            select province, income_index, explode(dates) as signal_date
            from (select *, (select collect_set(event_date) from {{event_dates}}) as dates from {{provinces}})
        )
        left join (select province, keyword, max(trend_score) as best_score from {{trends}} group by all)
            using (province)
        left join (select holiday_date, min(english_name) as holiday_name from {{holidays}} group by all)
            on holiday_date = string(signal_date)
    """,
    "srm_check": f"""
        select * except (statistic), round(statistic, 4) as chi_squared_statistic,
            if(statistic > {SRM_CRITICAL_VALUE}, '{SRM_WARNING}', '{SRM_PASS}') as srm_status
        from (
            select *, coalesce(power(observed_control - observed_treatment, 2) / total_observed, 0) as statistic
            from (
                select coalesce(sum(users) filter (where experiment_variant = 'control'), 0) as observed_control,
                    coalesce(sum(users) filter (where experiment_variant = 'treatment'), 0) as observed_treatment,
                    sum(users) as total_observed
                from (
                    select experiment_variant, bit_count(bit_or(bits)) as users
                    from {{arm_users}} group by experiment_variant, word_no
                )
            )
        )
    """,
}

# The two dimension files are standard CSV with a header row, and their columns are resolved by name.
CSV_OPTIONS = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"'}
CATEGORY_SCHEMA = StructType(
    [StructField("categoryid", LongType()), StructField("parentid", LongType())]
)
PROVINCE_SCHEMA = StructType(
    [
        StructField("province", StringType()),
        StructField("income_index", DoubleType()),
        StructField("population_weight", DoubleType()),
    ]
)

# Neutral defaults for a missing province file: name, income index and population weight.
FALLBACK_PROVINCES = (
    ("East", 1.0, 0.25),
    ("North", 1.0, 0.25),
    ("South", 1.0, 0.25),
    ("West", 1.0, 0.25),
)


def explode_session_days() -> Column:
    """Explode each session into one row per day that it spans."""
    return explode(
        sequence(floor(col("start_ms") / DAY_MS), floor(col("end_ms") / DAY_MS))
    ).alias("day_no")


def collect_distinct_days(df: DataFrame) -> set[int]:
    """Collect the distinct ``day_no`` values to the driver. The result is bounded by the number of calendar days."""
    return {day for (day,) in df.select("day_no").distinct().collect()}


def find_days_with_stale_flags(
    session_log: DataFrame, old_holidays: list[int], new_holidays: list[int]
) -> set[int]:
    """Return the days whose ``context_active`` flags are invalidated by a new holiday list.

    These are the days spanned by sessions that start on an added or removed holiday.
    """
    # Epoch day 0 is a Thursday. Weekends are skipped because they are flagged whether or not they are holidays.
    changed_days = [
        day for day in set(old_holidays) ^ set(new_holidays) if (day + 3) % 7 < 5
    ]
    is_affected = col("day_no").isin(changed_days) & (
        col("day_no") == floor(col("start_ms") / DAY_MS)
    )
    return collect_distinct_days(
        current_rows(session_log.filter(is_affected), "user_id", "start_ms").select(
            explode_session_days()
        )
    )


def build_events(
    seen_events: DataFrame,
    session_log: DataFrame,
    categories: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Build event table rows by joining seen events to their sessions and adding categories and context flags."""
    # Explode sessions into time slots and add the slot to the join key, so a very long session doesn't skew the join.
    session_slots = sequence(
        floor(col("start_ms") / SESSION_GAP_MS), floor(col("end_ms") / SESSION_GAP_MS)
    )
    slots = current_rows(session_log, "user_id", "start_ms").select(
        "user_id", "start_ms", explode(session_slots).alias("slot")
    )
    events = seen_events.withColumn("slot", floor(col("timestamp_ms") / SESSION_GAP_MS))
    events = events.join(slots.hint("merge"), ["user_id", "slot"])
    return (
        flag_context_days(
            assign_categories(events, categories), utc_date("start_ms"), holidays
        )
        .withColumn("event_id", event_id())
        .withColumn("session_id", concat_ws("_", "user_id", "start_ms"))
        .withColumn("is_treatment", is_treatment())
        .select(
            *EVENT_COLUMNS, "inserted_at", utc_date("timestamp_ms").alias("event_date")
        )
        .hint("rebalance", "event_date")
    )


def update_events(
    spark: SparkSession, store: str, holidays: DataFrame, key: list[str]
) -> None:
    """Merge new loads into the ``events`` table, and rewrite the partitions affected by them or by context changes.

    Rows are deduplicated against earlier loads on ``key``. A date partition that gains an event, or has a session that
    now starts earlier, is patched: only the affected users' events are recomputed, and the rest are copied without a
    shuffle. A partition whose flags are invalidated by a changed holiday list is fully rebuilt from the seen events and
    the session table. So is every partition that an interrupted run planned to overwrite, as recorded in ``rewrites``.
    The ``merges`` commit log is written last.
    """
    refuse_if_erasing(spark, store)
    if list_matching_paths(spark, f"{store}/events") and not list_matching_paths(
        spark, f"{store}/seen_events"
    ):
        raise ValueError(
            f"The events in {store} were built whole, and a load would replace them. Use another store."
        )
    batch_id = len(list_committed_partitions(spark, f"{store}/merges", "batch_id"))
    last_commit = (
        spark.read.parquet(f"{store}/merges/batch_id={batch_id - 1}").first().asDict()
        if batch_id
        else {}
    )
    loads = [
        f"{table}/{column}={number}"
        for table, column in (("accepted_lines", "batch_id"), ("actions", "load_no"))
        for number in list_committed_partitions(spark, f"{store}/{table}", column)
    ]
    new_loads = [
        f"{store}/{load}" for load in loads if load not in last_commit.get("loads", [])
    ]
    session_changes = merge_into_sessions(
        spark.read.schema(ACTION_SCHEMA).parquet(*new_loads), batch_id, store, key
    )
    session_log = read_log(spark, f"{store}/sessions", SESSION_LOG_SCHEMA)
    categories = spark.read.parquet(f"{store}/categories")
    category_digest = (
        categories.select("categoryid")
        .distinct()
        .agg(bit_xor(xxhash64("categoryid")))
        .first()[0]
    )
    holiday_list = sorted(
        collect_distinct_days(
            get_holiday_dates(holidays).select(unix_date("holiday_on").alias("day_no"))
        )
    )

    new_events = spark.read.schema(SEEN_EVENT_SCHEMA).parquet(
        f"{store}/seen_events/batch_id={batch_id}"
    )
    deleted_session_days = session_changes.filter(
        col("change_type") == "delete"
    ).select("user_id", explode_session_days())
    affected_keys = (
        new_events.select("user_id", "day_no")
        .unionByName(deleted_session_days)
        .distinct()
    )
    all_days = live_folders(spark, f"{store}/seen_events").keys()

    # Category assignment depends on the set of category ids, so a change to that set invalidates every partition.
    is_full_refresh = (
        "holiday_days" not in last_commit
        or last_commit["category_digest"] != category_digest
    )
    rebuild_days, patch_days = set(all_days), set()
    if not is_full_refresh:
        past_rewrites = (
            spark.read.schema("day_no long, batch_id int")
            .parquet(f"{store}/rewrites")
            .distinct()
            .collect()
        )
        n_rewrites = Counter(day for day, _ in past_rewrites)
        affected_days = collect_distinct_days(affected_keys)
        rebuild_days = find_days_with_stale_flags(
            session_log, last_commit["holiday_days"], holiday_list
        )
        rebuild_days |= {day for day, batch in past_rewrites if batch == batch_id}
        rebuild_days |= {
            day for day in affected_days if n_rewrites[day] % MAX_PATCHES == 0
        }
        # All days outside the date range share the null date partition, so they are always written together.
        rebuild_days |= {day for day in all_days if not -(2**31) <= day < 2**31}
        patch_days = affected_days - rebuild_days
    stale_days = explode(
        lit(sorted(rebuild_days | patch_days)).cast("array<long>")
    ).alias("day_no")
    rewrites = spark.range(1, numPartitions=1).select(stale_days)
    rewrites.write.mode("append").parquet(f"{store}/rewrites/batch_id={batch_id}")

    seen_events = read_days(
        spark, f"{store}/seen_events", SEEN_EVENT_SCHEMA, rebuild_days | patch_days
    )
    is_rebuild_day, is_patch_day = (
        col("day_no").isin(list(days)) for days in (rebuild_days, patch_days)
    )
    patch_filter = build_key_filter(affected_keys.filter(is_patch_day))
    seen_events, session_log = (
        df.filter(is_rebuild_day).unionByName(
            patch_filter.passing(df.filter(is_patch_day))
        )
        for df in (seen_events, session_log)
    )
    events = build_events(seen_events, session_log, categories, holidays)
    if patch_days:
        existing_events = spark.read.schema(STORED_EVENT_SCHEMA).parquet(
            f"{store}/events"
        )
        existing_events = existing_events.withColumn(
            "day_no", unix_date("event_date")
        ).filter(is_patch_day)
        events = events.unionByName(
            patch_filter.failing(existing_events).drop("day_no")
        )
    writer = events.write.mode("overwrite").option(
        "partitionOverwriteMode", "static" if is_full_refresh else "dynamic"
    )
    writer.options(**PARQUET_COMPRESSION_OPTIONS).partitionBy("event_date").parquet(
        f"{store}/events"
    )

    commit_columns = {
        "loads": lit(loads).cast("array<string>"),
        "category_digest": lit(category_digest).cast("long"),
        "holiday_days": lit(holiday_list).cast("array<int>"),
    }
    writer = (
        spark.range(1, numPartitions=1)
        .withColumns(commit_columns)
        .drop("id")
        .write.options(**SUCCESS_MARKER_OPTIONS)
    )
    writer.mode("overwrite").parquet(f"{store}/merges/batch_id={batch_id}")


def ingest(
    spark: SparkSession,
    input_dir: str,
    store: str,
    feeds_dir: str | None = None,
    fallback_provinces: tuple[tuple[str, float, float], ...] = FALLBACK_PROVINCES,
    keep_retries: bool = False,
) -> DataFrame:
    """Load an export into the store's raw tables, and return each table's write mode and row count.

    ``input_dir`` holds the ``clickstream`` directory with every CSV file so far, ``category_tree.csv`` and
    ``province_income.csv``; any of them may be missing. ``feeds_dir``, which defaults to ``input_dir``, holds the
    holiday and trend API responses with their reference tables. Only files that weren't loaded before are read, and
    their malformed lines are appended to the ``quarantine`` table. An event whose id is already stored is skipped,
    unless ``keep_retries`` is set and it has a different transaction id.
    """
    refuse_if_erasing(spark, store)
    categories = build_fallback_categories(spark)
    if list_matching_paths(spark, f"{input_dir}/category_tree.csv"):
        csv_df = spark.read.csv(f"{input_dir}/category_tree.csv", **CSV_OPTIONS)
        if not csv_df.isEmpty():
            categories = csv_df.select(
                *[
                    parse_integer(col(name)).alias(name)
                    for name in CATEGORY_SCHEMA.names
                ]
            )
    categories.write.mode("overwrite").parquet(f"{store}/categories")

    provinces = spark.createDataFrame(list(fallback_provinces), PROVINCE_SCHEMA)
    if list_matching_paths(spark, f"{input_dir}/province_income.csv"):
        csv_df = spark.read.csv(f"{input_dir}/province_income.csv", **CSV_OPTIONS)
        if not csv_df.isEmpty():
            provinces = csv_df.select(
                *[col(field.name).try_cast(field.dataType) for field in PROVINCE_SCHEMA]
            )
    provinces.write.mode("overwrite").parquet(f"{store}/provinces")

    feeds_dir = feeds_dir or input_dir
    load_holidays(spark, feeds_dir, store)
    load_trends(spark, feeds_dir, store)

    if list_matching_paths(spark, f"{input_dir}/clickstream"):
        follow_action_files(spark, f"{input_dir}/clickstream", store).awaitTermination()
    else:
        logger.warning("%s has no clickstream folder; no events are loaded.", input_dir)
    dedup_key = [name for name in EVENT_KEY if keep_retries or name != "transaction_id"]
    update_events(
        spark,
        store,
        spark.read.parquet(f"{feeds_dir}/holiday_calendar.parquet"),
        dedup_key,
    )

    table_stats = []
    for name, mode in WRITE_MODES.items():
        reader = (
            spark.read.schema(STORED_EVENT_SCHEMA) if name == "events" else spark.read
        )
        labels = lit(name).alias("table_name"), lit(mode).alias("write_mode")
        table_stats.append(
            reader.parquet(f"{store}/{name}").agg(
                *labels, count("*").alias("row_count")
            )
        )
    return reduce(DataFrame.unionByName, table_stats)


def get_catalog_prefix(spark: SparkSession, store_name: str | None, layer: str) -> str:
    """Return the catalog name prefix for one layer of a store.

    A named store has a schema per layer, as in ``shop_marts.event_facts``. An unnamed one uses the current database,
    where all names except those of the models are prefixed with their layer, as in ``raw_events``.
    """
    if store_name is not None and not re.fullmatch(r"\w+", store_name, re.ASCII):
        raise ValueError(
            f"A store's name may hold only letters, digits and underscores, unlike {store_name!r}."
        )
    if store_name:
        return f"{store_name}_{layer}."
    return f"{spark.catalog.currentDatabase()}." + (
        "" if layer in ("staging", "marts", "checks") else f"{layer}_"
    )


def get_catalog_names(spark: SparkSession, store_name: str | None) -> dict[str, str]:
    """Return the qualified name of each of a store's raw tables and models."""
    return {
        name: get_catalog_prefix(spark, store_name, layer) + name
        for layer, names in LAYERS.items()
        for name in names
    }


def get_serving_names(spark: SparkSession, store_name: str | None) -> dict[str, str]:
    """The full name of each view that a dashboard should read, as in ``shop_serving.event_facts``."""
    return {
        name: get_catalog_prefix(spark, store_name, "serving") + name
        for name in SERVED_TABLES
    }


def switch_catalog(release: Release, store_name: str | None) -> None:
    """Point a store's catalog entries at a release: first all serving views atomically, then the tables one by one."""
    spark = release.spark
    names = get_catalog_names(release.spark, store_name)
    for layer in (*LAYERS, "serving", "releases"):
        spark.sql(
            f"create database if not exists {get_catalog_prefix(spark, store_name, layer).split('.')[0]}"
        )
    views = {
        name: view
        for name, view in get_serving_names(spark, store_name).items()
        if name in release.tables
    }
    serve_release(release, get_catalog_prefix(spark, store_name, "releases"), views)
    # Switch the fact table last, so that its location indicates whether the switch completed.
    for name in sorted(
        release.tables.keys() & names.keys(), key=lambda name: name == "event_facts"
    ):
        point_table(spark, names[name], release.path(name), release.tables[name].schema)


def stage_release(
    facts: DataFrame, store: str, store_name: str | None = None
) -> Release:
    """Write the facts, and the tables derived from the stored facts, to a release that readers can't see yet.

    ``facts`` should already be partitioned by date. If the previous run was interrupted while switching the catalog,
    that switch is completed first.
    """
    spark = facts.sparkSession
    current_release = live_release(spark, f"{store}/releases")
    published_path = table_properties(
        spark, get_catalog_names(spark, store_name)["event_facts"]
    ).get("switched_to")
    if current_release and published_path != current_release.path("event_facts"):
        switch_catalog(current_release, store_name)

    release = next_release(spark, f"{store}/releases")
    facts = release.write(
        "event_facts", facts, ["event_date"], watch=[MODEL_KEYS["event_facts"]]
    )
    with sized_tasks(spark, release.tables["event_facts"].row_count):
        report = compare_arms(compute_arm_metrics(facts))
        release.write(
            "significance_report", report, watch=[MODEL_KEYS["significance_report"]]
        )
        release.write("guardrail_report", compute_guardrails(facts))
        release.write("arm_users", build_user_bitmaps(facts))
    return release


def publish_release(release: Release, store_name: str | None = None) -> None:
    """Commit a staged release and make it live. In-flight reads finish on the previous release."""
    release.commit()
    switch_catalog(release, store_name)


def read_context(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the category, province, holiday and trend reference tables, keyed by raw table name."""
    return {
        name: spark.read.parquet(f"{data_dir}/{source}.parquet")
        for name, source in CONTEXT_SOURCES.items()
    }


def rebuild_marts(
    actions: DataFrame, data_dir: str, store: str, store_name: str | None = None
) -> None:
    """Build facts and reports from raw actions and publish them as a new release. The previous one stays readable."""
    actions = without_erased_users(actions, "visitorid", store)
    facts = build_facts_by_day(actions, **read_context(actions.sparkSession, data_dir))
    publish_release(stage_release(facts, store, store_name), store_name)


def list_event_dates(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Return each distinct ``event_date`` of an event table, from its partition names if possible to avoid a scan."""
    partition_values = [
        folder.rsplit("=", 1)[1]
        for folder in list_matching_paths(spark, f"{path}/event_date=*")
    ]
    if not partition_values:
        return (
            events.select(utc_date("timestamp_ms").alias("event_date"))
            .dropna()
            .distinct()
        )
    partitions_df = spark.range(1, numPartitions=1).select(
        explode(lit(partition_values)).alias("name")
    )
    return partitions_df.select(
        col("name").try_cast("date").alias("event_date")
    ).dropna()


def rebuild_and_publish_release(
    spark: SparkSession,
    store: str,
    raw_paths: dict[str, str] | None = None,
    store_name: str | None = None,
) -> None:
    """Build the next release from a store's raw tables, and publish it with those tables and the views."""
    paths = {
        name: (raw_paths or {}).get(name, f"{store}/{name}") for name in LAYERS["raw"]
    }
    raw_tables = {}
    for name, path in paths.items():
        if not list_matching_paths(spark, path):
            if name in RAW_COLUMNS:
                raise FileNotFoundError(
                    f"The raw table {name} is missing: nothing is stored at {path}."
                )
            continue
        has_no_event_files = name == "events" and not list_matching_paths(
            spark, f"{path}/{{event_date=*,*.parquet}}"
        )
        raw_tables[name] = (
            spark.read.schema(STORED_EVENT_SCHEMA) if has_no_event_files else spark.read
        ).parquet(path)
        if missing := [
            column
            for column in RAW_COLUMNS.get(name, [])
            if column not in raw_tables[name].columns
        ]:
            raise ValueError(
                f"The raw table {name} at {path} lacks the columns {', '.join(missing)}."
            )

    events = raw_tables.pop("events")
    facts = build_facts(
        add_session_metrics(events),
        raw_tables["provinces"],
        raw_tables["holidays"],
        raw_tables["trends"],
    )
    release = stage_release(facts, store, store_name)
    # A load overwrites the small raw tables in place, so serve snapshots of the versions these facts were built from.
    for name, table in (
        raw_tables | {"event_dates": list_event_dates(spark, events, paths["events"])}
    ).items():
        release.write(name, table)
    publish_release(release, store_name)

    names = get_serving_names(spark, store_name) | get_catalog_names(spark, store_name)
    point_table(
        spark,
        names["events"],
        list_matching_paths(spark, paths["events"])[0],
        events.schema,
    )
    for name, statement in VIEWS.items():
        point_view(spark, names[name], statement.format(**names))


def publish_models(
    spark: SparkSession,
    store: str,
    raw_paths: dict[str, str] | None = None,
    store_name: str | None = None,
) -> DataFrame:
    """Build and publish the six models from the raw tables, and return each model's row and column counts.

    The raw tables and models are registered under the names from ``get_catalog_names``. ``raw_paths`` overrides raw
    table locations, for example to use an event table with an injected effect. A failed build leaves the previous
    release in place.
    """
    refuse_if_erasing(spark, store)
    rebuild_and_publish_release(spark, store, raw_paths, store_name)
    names = get_catalog_names(spark, store_name)
    model_stats = [
        spark.table(names[name]).agg(
            lit(name).alias("model_name"),
            lit(materialization).alias("kind"),
            count("*").alias("row_count"),
            lit(len(spark.table(names[name]).columns)).alias("column_count"),
        )
        for name, materialization in MODEL_KINDS.items()
    ]
    return reduce(DataFrame.unionByName, model_stats)


def build_models(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the event table, then build and publish the models from it and the context reference tables."""
    destination = destination or new_output_path(spark, "build_models")
    context_paths = {
        name: f"{data_dir}/{source}.parquet" for name, source in CONTEXT_SOURCES.items()
    }
    load_events(spark, data_dir, destination)
    return publish_models(spark, destination, context_paths)


def build_store(
    spark: SparkSession, actions: DataFrame, data_dir: str, store: str, store_name: str
) -> None:
    """Fully rebuild a named store: copy the context tables, build events from ``actions``, and publish the models."""
    actions = without_erased_users(actions, "visitorid", store)
    context = read_context(spark, data_dir)
    for name, table in context.items():
        table.write.mode("overwrite").parquet(f"{store}/{name}")
    (
        prepare_events(actions, context["categories"], context["holidays"])
        .withColumns(
            {"inserted_at": current_timestamp(), "event_date": utc_date("timestamp_ms")}
        )
        .write.options(**PARQUET_COMPRESSION_OPTIONS)
        .mode("overwrite")
        .partitionBy("event_date")
        .parquet(f"{store}/events")
    )
    publish_models(spark, store, store_name=store_name)


def publish_stores(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the ``shop`` and ``storefront`` stores side by side, and return an inventory of their catalog objects.

    The inventory is built in a new Spark session from the schema names alone, so it shows what a dashboard would see.
    """
    destination = destination or new_output_path(spark, "publish_stores")
    lines = spark.read.parquet(f"{data_dir}/action_lines.parquet")
    clickstreams = {
        "shop": spark.read.parquet(f"{data_dir}/shop_actions.parquet"),
        "storefront": parse_lines(lines).filter(col("reason").isNull()),
    }
    for store_name, actions in clickstreams.items():
        build_store(spark, actions, data_dir, f"{destination}/{store_name}", store_name)

    dashboard_session = spark.newSession()
    entries = []
    for store_name, layer in itertools.product(clickstreams, LAYERS):
        for entry in dashboard_session.catalog.listTables(f"{store_name}_{layer}"):
            table = dashboard_session.table(f"{store_name}_{layer}.{entry.name}")
            user_count = (
                count_distinct("user_id")
                if "user_id" in table.columns
                else lit(None).cast("long")
            )
            entries.append(
                table.agg(
                    lit(store_name).alias("store_name"),
                    lit(layer).alias("layer"),
                    lit(entry.name).alias("object_name"),
                    lit("view" if entry.tableType == "VIEW" else "table").alias("kind"),
                    count("*").alias("row_count"),
                    user_count.alias("user_count"),
                )
            )
    reduce(DataFrame.unionByName, entries).write.mode("overwrite").parquet(
        f"{destination}/inventory"
    )
    return spark.read.parquet(f"{destination}/inventory")


def readout_changes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Compare every metric of the three readouts before and after the latest delivery.

    Both snapshots of the facts are written out, and the readouts are computed from those tables alone.
    """
    destination = destination or new_output_path(spark, "readout_changes")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")
    context = read_context(spark, data_dir)

    previous_actions = actions.filter(
        col("delivered_on") < actions.agg(F.max("delivered_on")).first()[0]
    )
    metric_dfs = []
    for snapshot, deliveries in (("previous", previous_actions), ("current", actions)):
        facts = build_facts_by_day(deliveries, **context)
        writer = facts.write.options(**PARQUET_COMPRESSION_OPTIONS).mode("overwrite")
        writer.partitionBy("event_date").parquet(f"{destination}/{snapshot}_facts")
        facts = spark.read.schema(facts.schema).parquet(
            f"{destination}/{snapshot}_facts"
        )

        readouts = [
            (
                "significance_report",
                compare_arms(compute_arm_metrics(facts)),
                col("segment"),
            ),
            (
                "guardrail_report",
                compute_guardrails(facts),
                concat_ws("/", "experiment_variant", "user_segment"),
            ),
            ("srm_check", compute_srm(facts), lit("all")),
        ]
        n_facts = facts.count()
        for model_name, report, row_key in readouts:
            with sized_tasks(spark, n_facts):
                report = write_scratch(report, model_name)
            metrics = [
                col(name).cast("double").alias(name)
                for name, dtype in report.dtypes
                if dtype != "string"
            ]
            metric_dfs.append(
                report.select(row_key.alias("row_key"), *metrics)
                .unpivot("row_key", None, "metric", "value")
                .withColumns(
                    {
                        "model_name": lit(model_name),
                        "is_current": lit(snapshot == "current"),
                    }
                )
            )

    previous = F.max(when(~col("is_current"), col("value")))
    current = F.max(when(col("is_current"), col("value")))
    change_type = (
        when(bool_and("is_current"), "added")
        .when(~bool_or("is_current"), "removed")
        .when(previous.eqNullSafe(current), "same")
        .otherwise("changed")
    )
    return (
        reduce(DataFrame.unionByName, metric_dfs)
        .groupBy("model_name", "row_key", "metric")
        .agg(
            previous.alias("previous_value"),
            current.alias("current_value"),
            change_type.alias("change_type"),
        )
    )


def read_models(
    spark: SparkSession, store: str, models: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given tables from a store's live release, falling back to the store directory of the same name."""
    release = live_release(spark, f"{store}/releases")
    return {
        name: (
            release.read(name)
            if release and name in release.tables
            else spark.read.parquet(f"{store}/{name}")
        )
        for name in models
    }


def check_keys(
    spark: SparkSession, store: str, keys: dict[str, str] = MODEL_KEYS
) -> DataFrame:
    """Test that each stored model's key, of any type, is unique and not null, and return one row per test.

    Failures are the number of duplicated values and the number of rows with a null key. For a model in a release, the
    null count recorded at write time is reused. Use ``failing_rows`` to list the rows themselves.
    """
    release = live_release(spark, f"{store}/releases")
    tables = find_tables(spark, key_tests(keys), read_models(spark, store, keys))
    results = []
    for model, key in keys.items():
        key_values = tables[model].select(
            tested_value(tables[model], key).alias("value")
        )
        table_metadata = release and release.tables.get(model)
        if table_metadata and key in table_metadata.null_counts:
            n_rows = table_metadata.row_count
            n_nulls = table_metadata.null_counts[key]
        else:
            n_rows, n_nulls = key_values.agg(
                count("*"), count_if(col("value").isNull())
            ).first()
        results.append(
            repeated_values(key_values).agg(
                lit(model).alias("model_name"),
                lit(key).alias("column_name"),
                lit(n_rows).cast("long").alias("rows_checked"),
                count("*").alias("unique"),
                lit(n_nulls).cast("long").alias("not_null"),
            )
        )
    return (
        reduce(DataFrame.unionByName, results)
        .unpivot(
            ["model_name", "column_name", "rows_checked"],
            ["unique", "not_null"],
            "test_name",
            "failures",
        )
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
        .select(
            "model_name",
            "column_name",
            "test_name",
            "rows_checked",
            "failures",
            "status",
        )
    )


def check_models(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Build the facts and the reports, and test their declared keys."""
    destination = destination or new_output_path(spark, "check_models")
    rebuild_marts(
        spark.read.parquet(f"{data_dir}/shop_actions.parquet"),
        data_dir,
        destination,
        "tested",
    )
    return check_keys(spark, destination)


def publish_weekly_report(
    spark: SparkSession, store: str, store_name: str | None = None
) -> DataFrame:
    """Compute the required sample size, test the published models, and publish ``weekly_report``.

    The report is published even if the sample is too small or a test fails; the ``ready`` and ``failed_tests`` columns
    flag those cases.
    """
    names = get_catalog_names(spark, store_name)
    required_users = plan_from_store(spark, store).first()["users_total"]
    srm_result = spark.table(names["srm_check"]).first()
    if srm_result["srm_status"] != SRM_PASS:
        logger.warning(
            "%s: %s against %s users.", srm_result["srm_status"], *srm_result[:2]
        )
    is_ready = (
        required_users is not None
        and (srm_result["total_observed"] or 0) > required_users
    )
    failed_tests = [
        test for test in check_keys(spark, store).collect() if test["status"] == "fail"
    ]
    for test in failed_tests:
        logger.warning(
            "The test %s failed on %s.%s.",
            test["test_name"],
            test["model_name"],
            test["column_name"],
        )

    status_columns = {"ready": lit(is_ready), "failed_tests": lit(len(failed_tests))}
    report = spark.table(names["significance_report"]).withColumns(status_columns)
    return replace_table(
        report,
        f"{store}/weekly_report",
        f"{get_catalog_prefix(spark, store_name, 'marts')}weekly_report",
    )


def rebuild_and_report(
    spark: SparkSession, store: str, store_name: str | None = None
) -> DataFrame:
    """Rebuild the models and publish the weekly report, as the final step of every weekly run.

    The models get a full refresh, since new holidays or trends can change any fact row.
    """
    refuse_if_erasing(spark, store)
    rebuild_and_publish_release(spark, store, store_name=store_name)
    return publish_weekly_report(spark, store, store_name)


def load_deliveries(deliveries: DataFrame, store: str, holidays: DataFrame) -> None:
    """Append the new rows of Parquet deliveries, excluding erased users, and update the event table."""
    actions = without_erased_users(
        deliveries.select(*ACTION_SCHEMA.names), "visitorid", store
    )
    append_new_rows(actions, f"{store}/actions", ACTION_SCHEMA.names)
    update_events(deliveries.sparkSession, store, holidays, EVENT_KEY)


def refresh_store(
    spark: SparkSession,
    deliveries: DataFrame,
    data_dir: str,
    store: str,
    store_name: str | None = None,
) -> DataFrame:
    """Run a weekly refresh from Parquet deliveries: load them and the context, update events, and publish the report.

    Rows that are already stored are skipped, so a delivery can safely be resent in full or in part.
    """
    refuse_if_erasing(spark, store)
    categories = spark.read.parquet(f"{data_dir}/category_tree.parquet")
    if categories.isEmpty():
        categories = build_fallback_categories(spark)
    categories.write.mode("overwrite").parquet(f"{store}/categories")
    spark.read.parquet(f"{data_dir}/province_income.parquet").write.mode(
        "overwrite"
    ).parquet(f"{store}/provinces")
    holidays = load_holidays(spark, data_dir, store)
    load_trends(spark, data_dir, store)

    load_deliveries(deliveries, store, holidays)
    return rebuild_and_report(spark, store, store_name)


def refresh_from_export(
    spark: SparkSession,
    input_dir: str,
    store: str,
    feeds_dir: str | None = None,
    store_name: str | None = None,
) -> DataFrame:
    """Run a weekly refresh from an export: ingest new CSV files, keeping retried payments, and publish the report."""
    ingest(spark, input_dir, store, feeds_dir, keep_retries=True)
    return rebuild_and_report(spark, store, store_name)


def weekly_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Refresh one store twice, with the earlier deliveries and then the latest, and return the second report."""
    destination = destination or new_output_path(spark, "weekly_refresh")
    actions = spark.read.parquet(f"{data_dir}/shop_actions.parquet")

    is_latest = col("delivered_on") == actions.agg(F.max("delivered_on")).first()[0]
    refresh_store(spark, actions.filter(~is_latest), data_dir, destination)
    return refresh_store(spark, actions.filter(is_latest), data_dir, destination)
