"""File intake: validate landing files, decide what the loader does with each,
and turn admissible files into all-string rows.

Everything is computed per file row with column expressions; the only joins
are with the loader's ledger (one row per file attempt, so it grows with the
number of files, not rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.specs import COLUMN_NAME_PATTERN, ENTITIES
from ledgerlake.sources import landing as L

LOADER_STATUSES = ("SUCCESS", "FAILED", "REJECTED", "SKIPPED")


def _arr(*items: Column) -> Column:
    return F.array_compact(F.array(*items))


def _csv_name(file_name: Column) -> Column:
    return (file_name != "") & F.lower(file_name).endswith(".csv")


def file_facts(landing: DataFrame) -> DataFrame:
    """Per landing file: name parts, normalised header, header report, data
    row count and whether a row is longer than the header."""
    parts = L.name_parts(F.col("file_name"))
    df = landing.withColumns(parts)
    df = df.withColumns({
        "_empty": F.coalesce(F.col("content") == "", F.lit(True)),
        "_header": L.header_names(F.col("content")),
    })
    df = df.withColumns({
        "_header_size": F.size("_header"),
        "_rows": F.size(L.data_lines(F.col("content"))),
    })
    df = df.withColumn("_long_row", L.has_long_row(F.col("content"), F.col("_header_size")))
    report = L.header_report(F.col("_header"), F.col("entity"))
    return df.withColumns({f"_{k}": v for k, v in report.items()})


def file_name_parse(landing: DataFrame) -> DataFrame:
    parts = L.name_parts(F.col("file_name"))
    df = landing.select("file_uri", *[v.alias(k) for k, v in parts.items()])
    error = (
        F.when(~F.col("pattern_ok"), F.lit("INVALID_FILE_NAME_PATTERN"))
        .when(F.col("load_date").isNull(), F.lit("INVALID_LOAD_DATE"))
    )
    return df.select("file_uri", "pattern_ok", "entity", "load_type", "load_date", error.alias("error"))


def file_validation(landing: DataFrame) -> DataFrame:
    """One audit row per landing file with status, error and warning codes.

    A name off the pattern or with an impossible date skips the content checks; an unreadable file (zero
    bytes, or a row longer than the header) skips the header and row checks.
    """
    return validation_from_facts(file_facts(landing))


def _line_base(line_facts: DataFrame, empty_files: DataFrame) -> DataFrame:
    with_lines = line_facts.select(
        "file_uri", "file_name", "modified_at",
        F.col("header").alias("_header"), F.col("data_rows").alias("_rows"),
        F.col("long_row").alias("_long_row"), F.lit(False).alias("_empty"),
    )
    empty = empty_files.select(
        "file_uri", "file_name", "modified_at",
        F.array(F.lit("")).alias("_header"), F.lit(0).cast("bigint").alias("_rows"),
        F.lit(False).alias("_long_row"), F.lit(True).alias("_empty"),
    )
    return with_lines.unionByName(empty)


def validation_facts_from_lines(line_facts: DataFrame, empty_files: DataFrame) -> DataFrame:
    """The facts ``validation_from_facts`` reads, for a real folder read as lines."""
    df = _line_base(line_facts, empty_files).withColumns(L.name_parts(F.col("file_name")))
    df = df.withColumn("_header_size", F.size("_header"))
    report = L.header_report(F.col("_header"), F.col("entity"))
    return df.withColumns({f"_{k}": v for k, v in report.items()})


def _told(codes: Column, columns: dict[str, Column]) -> Column:
    """Codes as one text, column codes followed by the names they are about; NULL without codes."""

    def tell(code: Column) -> Column:
        text = F.when(code == "FILE_READ_ERROR", F.concat(code, F.lit(": no text, or a row with more fields than the header")))
        for name, about in columns.items():
            text = text.when(code == name, F.concat(code, F.lit(": ['"), F.array_join(about, "', '"), F.lit("']")))
        return text.otherwise(code)

    return F.when(F.size(codes) > 0, F.array_join(F.transform(codes, tell), " | "))


def validation_from_facts(f: DataFrame) -> DataFrame:
    """File validation from per-file facts (name parts, header, row count,
    long-row and empty flags, header report)."""
    named = F.col("pattern_ok") & F.col("load_date").isNotNull()
    unreadable = F.col("_empty") | F.col("_long_row")
    readable = named & ~unreadable
    errors = (
        F.when(~F.col("pattern_ok"), F.array(F.lit("INVALID_FILE_NAME_PATTERN")))
        .when(F.col("load_date").isNull(), F.array(F.lit("INVALID_LOAD_DATE")))
        .when(unreadable, F.array(F.lit("FILE_READ_ERROR")))
        .otherwise(
            _arr(
                F.when(F.size("_duplicate_columns") > 0, F.lit("DUPLICATE_COLUMNS")),
                F.when(F.size("_missing_columns") > 0, F.lit("MISSING_MANDATORY_COLUMNS")),
                F.when(F.col("_rows") == 0, F.lit("EMPTY_DATAFRAME")),
                F.when(F.col("_rows") == 0, F.lit("ROW_COUNT_LESS_THAN_1")),
            )
        )
    )
    warnings = F.when(
        readable,
        _arr(
            F.when(F.size("_drift_columns") > 0, F.lit("ALLOWED_SCHEMA_DRIFT_COLUMNS")),
            F.when(F.size("_extra_columns") > 0, F.lit("UNEXPECTED_EXTRA_COLUMNS")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    header = F.array_distinct("_header")
    out = f.select(
        "file_uri", "file_name", "entity", "load_type", "load_date",
        F.when(readable, F.col("_rows")).cast("bigint").alias("row_count"),
        F.when(readable, F.col("_header_size")).cast("bigint").alias("column_count"),
        errors.alias("error_codes"),
        warnings.alias("warning_codes"),
        _told(errors, {
            "DUPLICATE_COLUMNS": F.col("_duplicate_columns"),
            "MISSING_MANDATORY_COLUMNS": F.filter("_mandatory", lambda c: F.array_contains("_missing_columns", c)),
        }).alias("errors"),
        _told(warnings, {
            "ALLOWED_SCHEMA_DRIFT_COLUMNS": F.filter(header, lambda c: F.array_contains("_drift_columns", c)),
            "UNEXPECTED_EXTRA_COLUMNS": F.filter(header, lambda c: F.array_contains("_extra_columns", c)),
        }).alias("warnings"),
    )
    return out.withColumn("status", F.when(F.size("error_codes") == 0, "PASSED").otherwise("FAILED"))


def successful_uris(processed: DataFrame) -> DataFrame:
    return processed.where(F.col("status") == "SUCCESS").select("file_uri").distinct()


FACT_COLUMNS = ["file_uri", "file_name", "modified_at", "entity", "_header", "_rows", "_long_row", "_empty"]


def loader_decisions(landing: DataFrame, processed: DataFrame, force: bool = False) -> DataFrame:
    """What the loader does with each ``.csv`` landing file, and why."""
    csv = landing.where(_csv_name(F.col("file_name")))
    source = F.lower(F.substring_index(F.col("file_name"), "_", 1))
    facts = file_facts(csv.withColumn("_source", source)).drop("entity").withColumnRenamed("_source", "entity")
    return decide(facts.select(*FACT_COLUMNS), processed, force)


def loader_facts_from_lines(line_facts: DataFrame, empty_files: DataFrame) -> DataFrame:
    """Loader facts for a real folder: ``sources.landing.file_facts_from_lines``
    for files with lines, plus ``empty_files`` (file_uri, file_name,
    modified_at) for files without any."""
    facts = _line_base(line_facts, empty_files).where(_csv_name(F.col("file_name")))
    return facts.withColumn("entity", F.lower(F.substring_index(F.col("file_name"), "_", 1))).select(*FACT_COLUMNS)


def decide(facts: DataFrame, processed: DataFrame, force: bool = False) -> DataFrame:
    """Loader outcome per file from its facts (``FACT_COLUMNS``).

    SKIPPED: already loaded (unless forced) or not one of the four entities.
    FAILED: zero bytes. REJECTED: a repeated, invalid or missing header
    column, checked in that order. FAILED: a row longer than the header.
    Otherwise SUCCESS with the number of data rows.
    """
    report = L.header_report(F.col("_header"), F.col("entity"))
    facts = facts.withColumns({f"_{k}": v for k, v in report.items()})
    if force:
        facts = facts.withColumn("_done", F.lit(False))
    else:
        done = successful_uris(processed).withColumn("_done", F.lit(True))
        facts = facts.join(done, ["file_uri"], "left").withColumn("_done", F.coalesce("_done", F.lit(False)))
    known = F.col("entity").isin(*ENTITIES)
    bad_name = F.exists("_header", lambda c: ~c.rlike(COLUMN_NAME_PATTERN))
    reason = (
        F.when(~known, F.lit("UNKNOWN_SOURCE"))
        .when(F.col("_done"), F.lit("ALREADY_PROCESSED"))
        .when(F.col("_empty"), F.lit("EMPTY_FILE"))
        .when(F.size("_duplicate_columns") > 0, F.lit("DUPLICATE_COLUMNS"))
        .when(bad_name, F.lit("INVALID_COLUMN_NAME"))
        .when(F.size("_missing_columns") > 0, F.lit("MISSING_COLUMNS"))
        .when(F.col("_long_row"), F.lit("ROW_LONGER_THAN_HEADER"))
    )
    status = (
        F.when(~known | F.col("_done"), F.lit("SKIPPED"))
        .when(F.col("_empty"), F.lit("FAILED"))
        .when((F.size("_duplicate_columns") > 0) | bad_name | (F.size("_missing_columns") > 0), F.lit("REJECTED"))
        .when(F.col("_long_row"), F.lit("FAILED"))
        .otherwise(F.lit("SUCCESS"))
    )
    out = facts.withColumns({"status": status, "reason": reason})
    return out.withColumn("rows_loaded", F.when(F.col("status") == "SUCCESS", F.col("_rows")).cast("bigint"))


def raw_load(landing: DataFrame, processed: DataFrame, force: bool = False) -> DataFrame:
    d = loader_decisions(landing, processed, force)
    return d.select("file_uri", F.col("entity").alias("source_name"), "status", "rows_loaded")


def load_summary(decisions: DataFrame, spark) -> DataFrame:
    statuses = spark.createDataFrame([(s,) for s in LOADER_STATUSES], "status string")
    counts = decisions.groupBy("status").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.coalesce("rows_loaded", F.lit(0))).alias("rows_loaded")
    )
    joined = statuses.join(F.broadcast(counts), ["status"], "left")
    return joined.select(
        "status",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def registry_check(landing: DataFrame) -> DataFrame:
    """The loader's registry verdict on each non-empty ``.csv`` file's header."""
    csv = landing.where(_csv_name(F.col("file_name")) & (F.col("content") != ""))
    df = csv.select(
        "file_uri",
        F.lower(F.substring_index(F.col("file_name"), "_", 1)).alias("source_name"),
        L.header_names(F.col("content")).alias("_header"),
    )
    report = L.header_report(F.col("_header"), F.col("source_name"))
    df = df.withColumns({f"_{k}": v for k, v in report.items()})
    result = (
        F.when(~F.col("source_name").isin(*ENTITIES), F.lit("UNKNOWN_SOURCE"))
        .when(F.size("_duplicate_columns") > 0, F.lit("DUPLICATE_COLUMNS"))
        .when(F.exists("_header", lambda c: ~c.rlike(COLUMN_NAME_PATTERN)), F.lit("INVALID_COLUMN_NAME"))
        .when(F.size("_missing_columns") > 0, F.lit("MISSING_COLUMNS"))
        .otherwise(F.lit("OK"))
    )
    df = df.withColumn("result", result)
    return df.select(
        "file_uri", "source_name", "result",
        F.when(F.col("result") == "OK", F.col("_new_columns")).alias("new_columns"),
    )


def header_contract(landing: DataFrame) -> DataFrame:
    """Header of each well-named, non-empty file against its entity's columns."""
    f = landing.withColumns(L.name_parts(F.col("file_name"))).where(F.col("pattern_ok") & (F.col("content") != ""))
    f = f.withColumn("header", L.header_names(F.col("content")))
    report = L.header_report(F.col("header"), F.col("entity"))
    f = f.withColumns({k: v for k, v in report.items() if k in ("duplicate_columns", "missing_columns", "drift_columns", "extra_columns")})
    ok = (F.size("duplicate_columns") == 0) & (F.size("missing_columns") == 0)
    return f.select(
        "file_uri", "entity", "header", "duplicate_columns", "missing_columns", "drift_columns", "extra_columns",
        ok.alias("ok"),
    )


def admissible_files(landing: DataFrame) -> DataFrame:
    """Files whose rows can be parsed: well named, non-empty, a clean header
    with every mandatory column, and no row longer than the header."""
    f = file_facts(landing)
    bad_name = F.exists("_header", lambda c: ~c.rlike(COLUMN_NAME_PATTERN))
    ok = (
        F.col("pattern_ok") & ~F.col("_empty") & (F.size("_duplicate_columns") == 0) & ~bad_name
        & (F.size("_missing_columns") == 0) & ~F.col("_long_row")
    )
    return f.where(ok).select(*landing.columns, "entity")


def csv_scan(landing: DataFrame) -> DataFrame:
    return L.csv_rows(admissible_files(landing))


def pending_files(landing: DataFrame, processed: DataFrame) -> DataFrame:
    csv = landing.where(_csv_name(F.col("file_name")))
    ledger = processed.groupBy("file_uri").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "processed_timestamp").alias("last_status"),
        F.count_if(F.col("status") == "SUCCESS").alias("_successes"),
    )
    joined = csv.select("file_uri", "file_name").join(ledger, ["file_uri"], "left")
    return joined.where(F.coalesce(F.col("_successes"), F.lit(0)) == 0).select(
        "file_uri", "file_name",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
    )


def ledger_file_status(processed: DataFrame) -> DataFrame:
    latest = F.struct(F.col("processed_timestamp"), F.col("batch_id").isNotNull(), F.col("batch_id"))
    is_success = F.col("status") == "SUCCESS"
    return processed.groupBy("file_uri").agg(
        F.max_by("source_name", latest).alias("source_name"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_success).alias("successes"),
        F.max_by("status", latest).alias("last_status"),
        F.max_by("batch_id", latest).alias("last_batch_id"),
        F.min(F.when(is_success, F.col("processed_timestamp"))).alias("first_success_at"),
        F.sum(F.when(is_success, F.col("row_count"))).cast("bigint").alias("rows_loaded"),
    )


def stamp_lineage(rows: DataFrame, batches: DataFrame, run_id: str | None, columns: list[str]) -> DataFrame:
    """Raw rows, one text column per name in ``columns``, with the four lineage
    columns; one batch and time per file. Values stay in their ``fields`` map until
    here, so no name in a file's header can clash with a column of the loader.

    The batch table has one row per loaded file; adaptive execution
    broadcasts it when its measured size allows."""
    joined = rows.join(batches, ["file_uri"], "inner")
    return joined.select(
        *[F.col("fields").getItem(c).alias(c) for c in columns],
        F.col("file_uri").alias("source_file_name"),
        "batch_id",
        F.lit(run_id).cast("string").alias("pipeline_run_id"),
        F.col("load_timestamp").cast("timestamp").alias("load_timestamp"),
    )

