"""Operational analytics over the lake's object listing, notifications, job runs and logs.

These are whole-table versions of what a monitor would look up a few API
results at a time: every record, every run and every object counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.functions.kpis import size_label
from weblake.functions.parsing import url_decode_key
from weblake.functions.time import utc_date, utc_hour_start
from weblake.schema import LAYER_JOBS, RETENTION_CAP_DAYS

FAILED_STATES = ("FAILED", "TIMEOUT")
LOG_LEVELS = ("INFO", "WARN", "ERROR", "DEBUG")
CREATED_EVENTS = ("ObjectCreated:Put", "ObjectCreated:CompleteMultipartUpload")

NOTIFICATION_SCHEMA = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventName", T.StringType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([
                T.StructField("key", T.StringType()),
                T.StructField("size", T.LongType()),
            ])),
        ])),
    ]))),
])


def _utc(at: dt.datetime) -> dt.datetime:
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def layer_of(key: str | Column) -> Column:
    """Top-level folder of an object key (the text before the first '/')."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring_index(k, "/", 1)


def files_only(objects: DataFrame) -> DataFrame:
    """Objects without the folder markers (keys ending in '/')."""
    return objects.filter(~F.col("key").endswith("/"))


# ---------------------------------------------------------------- storage


def storage_summary(objects: DataFrame) -> DataFrame:
    """Files, bytes, a readable size and the newest file per top-level folder."""
    agg = (
        files_only(objects)
        .withColumn("layer", layer_of("key"))
        .groupBy("layer")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size").alias("total_bytes"),
            F.max_by("key", F.struct("last_modified", "key")).alias("newest_key"),
            F.max("last_modified").alias("newest_modified"),
        )
    )
    return agg.select(
        "layer", "files", "total_bytes", size_label("total_bytes").alias("size_label"),
        "newest_key", "newest_modified",
    )


def recent_uploads(objects: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest files per top-level folder (ties by key).

    Spark keeps only the top ``k`` per folder on the map side, so a folder
    with millions of files never gathers them in one task.
    """
    w = Window.partitionBy("layer").orderBy(F.col("last_modified").desc(), F.col("key").asc())
    return (
        files_only(objects)
        .withColumn("layer", layer_of("key"))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("layer", F.col("rank").cast("int").alias("rank"), "key", "size", "last_modified")
    )


RULES_AS_EXPRESSIONS = 1_000  # rule counts up to this become one projection; more are joined


def retention_report(
    objects: DataFrame,
    rules: DataFrame,
    as_of: dt.datetime,
    cap: int = RETENTION_CAP_DAYS,
    max_inline_rules: int = RULES_AS_EXPRESSIONS,
) -> DataFrame:
    """Objects and bytes per folder and the storage tier each object is due for.

    ``rules`` holds (prefix, action, days, storage_class) lifecycle
    definitions. An expiry wins; otherwise the applying transition with the
    largest ``days`` decides; otherwise the object stays STANDARD.

    A lifecycle configuration is usually a handful of rules: after a count
    check they become one CASE projection over the listing, so the scan is
    followed only by a map-side combined aggregate. A larger rule table is
    never truncated; it is joined instead (``_tier_by_prefix_join``).
    """
    files = files_only(objects).withColumn("layer", layer_of("key"))
    today = utc_date(F.lit(_utc(as_of)))
    files = files.withColumn("_age", F.datediff(today, utc_date("last_modified")))
    usable = rules.select("prefix", "action", "days", "storage_class").filter(
        F.col("prefix").isNotNull() & F.col("days").isNotNull()
    )
    listed = usable.limit(max_inline_rules + 1).collect()
    if len(listed) <= max_inline_rules:
        tiered = files.withColumn("due_tier", _tier_expression(listed, cap))
    else:
        tiered = _tier_by_prefix_join(files, usable, cap)
    return tiered.groupBy("layer", "due_tier").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("total_bytes")
    )


def _tier_expression(rules: list, cap: int) -> Column:
    """The due tier of a listed object as one CASE expression over a few rules."""
    age = F.col("_age")
    expire = F.lit(False)
    transitions = []
    for prefix, action, days, storage_class in rules:
        under = F.col("key").startswith(prefix)
        if action == "expire":
            expire = expire | (under & (age >= days))
        else:
            transitions.append((days, storage_class or "", under & (age >= min(days, cap)), storage_class))
    tier = F.when(expire, F.lit("EXPIRE"))
    for _days, _name, applies, storage_class in sorted(transitions, key=lambda t: (t[0], t[1]), reverse=True):
        tier = tier.when(applies, F.lit(storage_class))
    return tier.otherwise(F.lit("STANDARD"))


def _tier_by_prefix_join(files: DataFrame, rules: DataFrame, cap: int) -> DataFrame:
    """The due tier of every listed object for a rule table of any size.

    A prefix match is turned into an equi-join: each object offers its own
    key prefixes at the lengths the rule prefixes have (the distinct
    lengths are bounded by the longest prefix, not by the number of rules),
    and those meet the rules on equal text. The rule side is joined by
    broadcast when adaptive execution measures it small, else by a shuffle
    whose hot prefixes adaptive skew handling splits. Every object keeps one
    row (explode_outer) whether or not a rule matches, and one aggregate per
    object decides its tier.
    """
    lengths = sorted(r[0] for r in rules.select(F.length("prefix")).distinct().collect())
    key = F.col("key")
    prefixes = F.filter(
        F.array(*[F.when(F.length(key) >= n, F.substring(key, 1, n)) for n in lengths]),
        lambda p: p.isNotNull(),
    )
    candidates = files.withColumn("_object", F.monotonically_increasing_id()).select(
        "_object", "layer", "size", "_age", F.explode_outer(prefixes).alias("prefix")
    )
    pairs = candidates.join(rules, "prefix", "left")
    action = F.coalesce(F.col("action"), F.lit(""))
    expires = (action == "expire") & (F.col("_age") >= F.col("days"))
    moves = F.col("days").isNotNull() & (action != "expire") & (F.col("_age") >= F.least(F.col("days"), F.lit(cap)))
    best = F.when(moves, F.struct("days", F.coalesce("storage_class", F.lit("")).alias("_name"), "storage_class"))
    per_object = pairs.groupBy("_object").agg(
        F.first("layer").alias("layer"),
        F.first("size").alias("size"),
        F.bool_or(expires).alias("_expire"),
        F.max(best).alias("_best"),
    )
    tier = (
        F.when(F.col("_expire"), F.lit("EXPIRE"))
        .when(F.col("_best").isNotNull(), F.col("_best.storage_class"))
        .otherwise(F.lit("STANDARD"))
    )
    return per_object.withColumn("due_tier", tier)


# ---------------------------------------------------------------- job runs


def latest_job_status(runs: DataFrame) -> DataFrame:
    """Each job's latest run (by start, ties by larger run id) and its total run count."""
    latest = F.max_by(
        F.struct("state", "run_id", "started_on", "completed_on", "execution_time", "error_message"),
        F.struct("started_on", "run_id"),
    )
    agg = runs.groupBy("job_name").agg(latest.alias("_l"), F.count(F.lit(1)).alias("total_runs"))
    return agg.select(
        "job_name", "_l.state", "_l.run_id", "_l.started_on", "_l.completed_on",
        "_l.execution_time", "_l.error_message", "total_runs",
    )


def job_run_daily(runs: DataFrame) -> DataFrame:
    """Runs, failures, retries, running runs and durations per job and UTC start date."""
    return (
        runs.withColumn("run_date", utc_date("started_on"))
        .groupBy("job_name", "run_date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("state").isin(*FAILED_STATES)).alias("failed"),
            F.count_if(F.col("attempt") > 0).alias("retries"),
            F.count_if(F.col("state") == "RUNNING").alias("running"),
            F.avg("execution_time").alias("avg_execution_time"),
            F.max("execution_time").alias("max_execution_time"),
            F.sum("records_read").alias("records_read"),
        )
    )


def error_head(message: str | Column) -> Column:
    """First line of an error message without surrounding white space; NULL for no message."""
    m = F.col(message) if isinstance(message, str) else message
    first_line = F.regexp_extract(m, r"^([^\r\n]*)", 1)
    head = F.regexp_replace(first_line, r"^\s+|\s+$", "")
    return F.when(m.isNull() | (m == ""), F.lit(None).cast("string")).otherwise(head)


def failed_run_errors(runs: DataFrame) -> DataFrame:
    """Failed or timed-out runs per job and first line of the error, with the latest start."""
    return (
        runs.filter(F.col("state").isin(*FAILED_STATES))
        .withColumn("error_head", error_head("error_message"))
        .groupBy("job_name", "error_head")
        .agg(F.count(F.lit(1)).alias("failures"), F.max("started_on").alias("last_started_on"))
    )


# ---------------------------------------------------------------- logs


def log_level(message: str | Column) -> Column:
    """Severity: the first word when it is a level, else ERROR for errors and exceptions, else OTHER."""
    m = F.col(message) if isinstance(message, str) else message
    first = F.regexp_extract(m, r"^(\S+)", 1)
    return (
        F.when(first.isin(*LOG_LEVELS), first)
        .when(m.contains("ERROR") | m.contains("Exception"), F.lit("ERROR"))
        .otherwise(F.lit("OTHER"))
    )


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Distinct log lines per group, UTC hour and severity.

    Copies share their ``log_event_id``, so counting distinct ids removes
    repeated deliveries inside the aggregation itself.
    """
    return (
        lines.withColumn("hour", utc_hour_start("ts"))
        .withColumn("level", log_level("message"))
        .groupBy("log_group", "hour", "level")
        .agg(F.count_distinct("log_event_id").alias("lines"))
    )


def recent_invocations(lines: DataFrame, log_group: str, pattern: str, as_of: dt.datetime) -> DataFrame:
    """Matching log lines of one group in the five minutes up to ``as_of``, and the latest one."""
    end = _utc(as_of)
    start = end - dt.timedelta(minutes=5)
    matching = lines.filter(
        (F.col("log_group") == log_group)
        & F.col("message").contains(pattern)
        & F.col("ts").between(F.lit(start), F.lit(end))
    )
    return matching.agg(
        F.count(F.lit(1)).alias("invocations"), F.max("ts").alias("last_invocation")
    )


COUNT_LINE_PATTERN = r"rows read=([0-9]+) kept=([0-9]+) rejected=([0-9]+)"


def run_log_reconciliation(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Each run's reported records read against the counts its own log lines state.

    A count line is one in the run's log stream saying
    'rows read=N kept=M rejected=R'; the latest one per run is used.
    """
    counted = lines.filter(F.col("message").rlike(COUNT_LINE_PATTERN)).select(
        F.col("log_stream").alias("run_id"),
        "ts", "log_event_id",
        *[
            F.regexp_extract("message", COUNT_LINE_PATTERN, i).try_cast("bigint").alias(name)
            for i, name in ((1, "read"), (2, "kept"), (3, "rejected"))
        ],
    )
    latest = counted.groupBy("run_id").agg(
        F.max_by(F.struct("read", "kept", "rejected"), F.struct("ts", "log_event_id")).alias("_c")
    )
    joined = runs.select("run_id", "job_name", "records_read").join(latest, "run_id", "left")
    out = joined.filter(F.col("records_read").isNotNull() | F.col("_c").isNotNull()).select(
        "run_id", "job_name", "records_read",
        F.col("_c.read").alias("logged_read"),
        F.col("_c.kept").alias("logged_kept"),
        F.col("_c.rejected").alias("logged_rejected"),
    )
    both = F.col("records_read").isNotNull() & F.col("logged_read").isNotNull()
    agree = (F.col("records_read") == F.col("logged_read")) & (
        F.col("logged_kept") + F.col("logged_rejected") == F.col("logged_read")
    )
    return out.withColumn("consistent", F.when(both, F.coalesce(agree, F.lit(False))))


# ---------------------------------------------------------------- notifications


def parse_notifications(events: DataFrame) -> DataFrame:
    """One row per record of every notification; one invalid row per unreadable payload."""
    parsed = events.withColumn("_records", F.from_json("payload", NOTIFICATION_SCHEMA)["Records"])
    # A readable list without records has no rows; an unreadable payload keeps one, without a record.
    records = parsed.filter(F.col("_records").isNull() | (F.size("_records") > 0)).select(
        "message_id", "received_at", F.col("_records").isNotNull().alias("is_valid"), F.posexplode_outer("_records").alias("position", "r")
    )
    key = F.col("r.s3.object.key")
    size = F.when(F.col("is_valid"), F.coalesce(F.col("r.s3.object.size"), F.lit(0)).cast("bigint"))
    layer = F.lit("unknown")
    for name in ("gold", "silver", "bronze"):
        layer = F.when(key.startswith(f"{name}/"), F.lit(name)).otherwise(layer)
    return records.select(
        "message_id", "received_at", F.col("position").cast("int").alias("position"), "is_valid",
        F.col("r.s3.bucket.name").alias("bucket"), key.alias("key"),
        size.alias("size_bytes"), (size / 1048576.0).alias("size_mib"),
        F.col("r.eventName").alias("event_name"), F.when(F.col("is_valid"), layer).alias("layer"),
    )


# Only what the JSON grammar allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ADDRESSED_RECORDS = (
    "Records array<struct<s3: struct<bucket: struct<name: variant>, object: struct<key: variant>>>>"
)


def is_json(payload: str) -> Column:
    """Whether a text is exactly one JSON value.

    The parser stops after the first value, so the text is put into a list
    before a mark that it can't contain itself: its own digest.
    """
    mark = F.md5(F.col(payload).cast("binary"))
    items = F.from_json(F.concat(F.lit("["), payload, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(items) == 2) & (F.try_element_at(items, F.lit(2)) == mark), F.lit(False))


def rejected_notifications(events: DataFrame) -> DataFrame:
    """Notifications that could not start a run for every file they name, with the first reason that applies.

    'not_json': the payload isn't exactly one JSON value; 'missing_records': it
    isn't an object with a field ``Records``; 'bad_record': that isn't a list,
    is empty, or has a record without a text as bucket name or object key.
    Payloads are copied unchanged.
    """
    records = F.from_json("payload", ADDRESSED_RECORDS, STRICT_JSON)["Records"]

    def is_text(value: Column) -> Column:
        return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))

    sound = F.forall(records, lambda r: is_text(r["s3"]["bucket"]["name"]) & is_text(r["s3"]["object"]["key"]))
    is_object = F.ltrim("payload", F.lit(" \t\r\n")).startswith("{")
    has_records = is_object & F.coalesce(F.array_contains(F.json_object_keys("payload"), "Records"), F.lit(False))
    reason = (
        F.when(~is_json("payload"), "not_json").when(~has_records, "missing_records")
        .when(~F.coalesce((F.size(records) > 0) & sound, F.lit(False)), "bad_record")
    )
    return events.select("message_id", "received_at", reason.alias("reason"), "payload").filter(F.col("reason").isNotNull())


def bronze_batch_key(key: str | Column) -> Column:
    """True for keys under 'bronze/' ending in '.json'."""
    k = F.col(key) if isinstance(key, str) else key
    return k.startswith("bronze/") & k.endswith(".json")


def created_bronze_records(notifications: DataFrame) -> DataFrame:
    """Valid object-created records for bronze JSON files, with the key URL-decoded."""
    return (
        notifications.filter(F.col("is_valid") & F.col("event_name").isin(*CREATED_EVENTS))
        .withColumn("key", url_decode_key("key"))
        .filter(bronze_batch_key("key"))
    )


def file_arrival_trigger(notifications: DataFrame) -> DataFrame:
    """One run per new bronze batch file, however often it was notified."""
    first = F.min_by(F.struct("bucket", "size_bytes"), F.struct("received_at", "message_id", "position"))
    agg = created_bronze_records(notifications).groupBy("key").agg(
        first.alias("_f"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.select("key", "_f.bucket", "_f.size_bytes", "first_received_at", "deliveries")


def unnotified_objects(objects: DataFrame, notifications: DataFrame) -> DataFrame:
    """Listed bronze batch files never notified, and notified keys missing from the listing."""
    notified = (
        notifications.filter(F.col("is_valid"))
        .select(url_decode_key("key").alias("key"))
        .filter(bronze_batch_key("key"))
        .distinct()
        .withColumn("_notified", F.lit(True))
    )
    listed = objects.filter(bronze_batch_key("key")).select("key", "last_modified", F.lit(True).alias("_listed"))
    both = listed.join(notified, "key", "full_outer")
    issue = F.when(F.col("_notified").isNull(), F.lit("not_notified")).when(
        F.col("_listed").isNull(), F.lit("not_listed")
    )
    return both.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select("key", "issue", "last_modified")


# ---------------------------------------------------------------- layers


def lake_status_report(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """One status line per layer (bronze, silver, gold): files, bytes, newest object, latest run."""
    spark = objects.sparkSession
    layers = spark.createDataFrame(list(LAYER_JOBS.items()), "layer string, job_name string")
    inside = objects.filter(F.col("key").contains("/"))  # an object named just 'bronze' is in no layer
    summary = storage_summary(inside).select("layer", "files", "total_bytes", "newest_key", "newest_modified")
    latest = latest_job_status(runs).select(
        "job_name", F.col("state").alias("last_state"), F.col("started_on").alias("last_started_on")
    )
    out = layers.join(summary, "layer", "left").join(latest, "job_name", "left")
    return out.select(
        "layer",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        "newest_key", "newest_modified", "job_name", "last_state", "last_started_on",
    )


# ---------------------------------------------------------------- batch files

BATCH_KEY_PATTERN = r"^bronze/logs_([0-9]{8})_([0-9]{6})[.]json$"


def batch_time(key: str | Column) -> Column:
    """UTC time written in a batch file name, NULL when it is not a real date and time."""
    k = F.col(key) if isinstance(key, str) else key
    d = F.regexp_extract(k, BATCH_KEY_PATTERN, 1)
    t = F.regexp_extract(k, BATCH_KEY_PATTERN, 2)
    iso = F.concat(
        F.substring(d, 1, 4), F.lit("-"), F.substring(d, 5, 2), F.lit("-"), F.substring(d, 7, 2),
        F.lit("T"), F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2), F.lit(":"), F.substring(t, 5, 2),
        F.lit("Z"),
    )
    return iso.try_cast("timestamp")


def batch_file_names(objects: DataFrame) -> DataFrame:
    """Bronze batch files directly under bronze/ with the time parsed from their names."""
    return objects.filter(F.col("key").rlike(BATCH_KEY_PATTERN)).select(
        "key", batch_time("key").alias("batch_time"), "size", "last_modified"
    )


def newest_batch_file(batches: DataFrame) -> DataFrame:
    """The batch file with the latest name time (ties by larger key), and whether any name is invalid."""
    agg = batches.agg(
        F.max_by(F.struct("key", "batch_time"), F.when(F.col("batch_time").isNotNull(), F.struct("batch_time", "key"))).alias("_n"),
        F.bool_or(F.col("batch_time").isNull()).alias("any_invalid"),
    )
    return agg.filter(F.col("_n.batch_time").isNotNull()).select("_n.key", "_n.batch_time", "any_invalid")


def next_completion(points: DataFrame, at: str, runs: DataFrame, found: str) -> DataFrame:
    """Add ``found``: the earliest end of a run that started at or after the time ``at``.

    Points and runs meet within their UTC day; what later days offer is one row
    for each day. Rows without a time find nothing.
    """
    days = runs.select(utc_date("started_on").alias("_day"), F.col("started_on").alias("_time"), F.col("completed_on").alias("_end"))
    days = days.filter("_end is not null")
    rows = points.filter(F.col(at).isNotNull()).withColumns({"_day": utc_date(at), "_time": F.col(at), "_end": F.lit(None).cast("timestamp"), "_point": F.lit(True)})
    both = rows.unionByName(days, allowMissingColumns=True)
    from_now = Window.partitionBy("_day").orderBy("_time").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    later_days = Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    per_day = both.groupBy("_day").agg(F.min("_end").alias("_first"))
    per_day = per_day.withColumn("_later", F.min("_first").over(later_days)).drop("_first")
    met = both.withColumn("_same_day", F.min("_end").over(from_now)).filter("_point").join(per_day, "_day")
    found_runs = met.select(*points.columns, F.least("_same_day", "_later").alias(found))
    return found_runs.unionByName(points.filter(F.col(at).isNull()).withColumn(found, F.lit(None).cast("timestamp")))


def bronze_to_gold_time(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """When each bronze batch file reached silver and then gold, and after how many seconds.

    A file is in silver with the first successful silver run that started after
    its arrival, and in gold with the first gold run that started after that.
    Files older than the first day with runs on record have no times.
    """
    done = runs.filter(F.col("state") == "SUCCEEDED")
    first_day = runs.agg(utc_date(F.min("started_on"))).first()[0]
    files = objects.filter(bronze_batch_key("key")).select("key", F.col("last_modified").alias("arrived_at"))
    files = files.withColumn("from", F.when(utc_date("arrived_at") >= F.lit(first_day), F.col("arrived_at")))
    silver = next_completion(files, "from", done.filter(F.col("job_name") == LAYER_JOBS["silver"]), "silver_at")
    gold = next_completion(silver, "silver_at", done.filter(F.col("job_name") == LAYER_JOBS["gold"]), "gold_at")

    def seconds(end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros("arrived_at")) / 1e6

    return gold.select(
        "key", "arrived_at", "silver_at", "gold_at",
        seconds("silver_at").alias("seconds_to_silver"), seconds("gold_at").alias("seconds_to_gold"),
    )
