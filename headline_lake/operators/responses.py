"""Recorded fetch attempts: classify, parse, wrap and summarise.

A response row is one HTTP attempt of one request (run, category, page).
An attempt is accepted when the status is 200 and the body is one JSON
object. Per-request outcomes are computed with a single grouped aggregation
over the at most two counted attempts, so there is no window and a hot
request key is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_lake.functions.jsontext import (
    JSON_WHITESPACE,
    is_json_object,
    parse_json_column,
    variant_is_integer,
    variant_is_string,
)
from headline_lake.functions.timefmt import (
    day_dir,
    day_key,
    ingestion_stamp,
    month_key,
    run_id,
    utc_date,
)

# Query-string credentials that must never leave the transport.
_SECRET_PARAM = r"(?i)(api[_-]?key|apikey|token|secret)=[^&\s]+"


def redact(text: Column) -> Column:
    """Mask credential parameters in error text."""
    return F.regexp_replace(text, _SECRET_PARAM, "$1=***")


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``is_object``, ``ok``, ``total_results``, ``article_count`` and
    ``status`` read from each body; the body is parsed once."""
    parsed = F.col("_parsed")
    total = F.try_variant_get(parsed, "$.totalResults", "variant")
    status = F.try_variant_get(parsed, "$.status", "variant")
    return (
        parse_json_column(responses, "body", "_parsed")
        .withColumn("is_object", is_json_object(F.col("body"), parsed))
        .select(
            "*",
            (F.coalesce(F.col("status_code") == 200, F.lit(False)) & F.col("is_object")).alias(
                "ok"
            ),
            F.when(
                F.col("is_object") & variant_is_integer(total),
                F.try_variant_get(total, "$", "bigint"),
            ).alias("total_results"),
            F.when(
                F.col("is_object"),
                F.size(F.try_variant_get(parsed, "$.articles", "array<variant>")),
            ).alias("_size"),
            F.when(
                F.col("is_object") & variant_is_string(status),
                F.try_variant_get(status, "$", "string"),
            ).alias("status"),
        )
        .withColumn("article_count", F.when(F.col("_size") >= 0, F.col("_size")).cast("int"))
        .drop("_parsed", "_size")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Accept or fail each attempt, with a reason and a redacted error text."""
    parsed = parse_bodies(responses)
    reason = (
        F.when(F.col("ok"), F.lit("ok"))
        .when(F.col("status_code").isNull(), F.lit("no_response"))
        .when(F.col("status_code") != 200, F.lit("http_status"))
        .otherwise(F.lit("bad_payload"))
    )
    recorded = redact(F.nullif(F.btrim(F.col("error")), F.lit("")))
    error = (
        F.when(F.col("ok"), F.lit(None).cast("string"))
        .when(
            F.col("status_code").isNull(),
            F.concat(F.lit("no response: "), F.coalesce(recorded, F.lit("no answer received"))),
        )
        .when(
            F.col("status_code") != 200,
            F.coalesce(recorded, F.concat(F.lit("HTTP "), F.col("status_code").cast("string"))),
        )
        .otherwise(F.lit("bad payload: status 200 with a body that is not a JSON object"))
    )
    return parsed.select("response_id", "ok", reason.alias("reason"), error.alias("error"))


def parse_payloads(responses: DataFrame) -> DataFrame:
    """Read ``totalResults``, the article count and ``status`` of each body."""
    return (
        parse_bodies(responses.where(F.col("body").isNotNull()))
        .select(
            "response_id",
            "is_object",
            "total_results",
            F.when(F.col("is_object"), F.col("article_count")).alias("article_count"),
            "status",
        )
    )


def accepted(responses: DataFrame) -> DataFrame:
    """Accepted attempts with their run clock's stamp and run day keys."""
    day = utc_date(F.col("run_ts"))
    return (
        parse_bodies(responses)
        .where("ok")
        .select(
            "*",
            ingestion_stamp(F.col("run_ts")).alias("ingestion_timestamp"),
            month_key(day).alias("y"),
            day_key(day).alias("d"),
        )
    )


def wrap_envelopes(responses: DataFrame) -> DataFrame:
    """Each accepted body beside its run's ingestion stamp, ready to land."""
    return accepted(responses).select(
        "response_id",
        "category",
        "run",
        "ingestion_timestamp",
        F.col("body").alias("data"),
        "y",
        "d",
    )


def envelope_line(stamp: Column, body: Column) -> Column:
    """One line of JSON: ``{"metadata":{"ingestion_timestamp":S},"data":BODY}``.

    The body is embedded as text, so every member, number and null is kept
    exactly. A JSON text can hold raw line breaks only as white space between
    tokens, so replacing them with spaces keeps the value and makes one line.
    """
    metadata = F.to_json(F.struct(stamp.alias("ingestion_timestamp")))
    data = F.regexp_replace(F.btrim(body, F.lit(JSON_WHITESPACE)), r"[\r\n]+", " ")
    return F.concat(
        F.lit('{"metadata":'), metadata, F.lit(',"data":'), data, F.lit("}")
    )


def serialize_envelopes(responses: DataFrame) -> DataFrame:
    """Render each accepted body and its stamp as one envelope line."""
    return accepted(responses).select(
        "response_id", envelope_line(F.col("ingestion_timestamp"), F.col("body")).alias("value")
    )


def snapshot_paths(responses: DataFrame) -> DataFrame:
    """Run id, day folder, plain-layout object key and lake folder per run
    clock and category."""
    day = utc_date(F.col("run_ts"))
    rid = run_id(F.col("run_ts"))
    return (
        responses.select("run_ts", "category")
        .distinct()
        .select(
            "run_ts",
            "category",
            rid.alias("run_id"),
            day_dir(day).alias("day_dir"),
        )
        .select(
            "*",
            F.concat_ws(
                "/", "category", "day_dir", F.concat(F.lit("data_"), "run_id", F.lit(".json"))
            ).alias("object_key"),
            F.concat(
                F.lit("category="), "category", F.lit("/"), "day_dir", F.lit("/run="), "run_id"
            ).alias("run_dir"),
        )
    )


def ingestion_stamps(responses: DataFrame) -> DataFrame:
    """The envelope stamp text of each distinct run clock."""
    return (
        responses.select("run_ts")
        .distinct()
        .select("run_ts", ingestion_stamp(F.col("run_ts")).alias("stamp"))
    )


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Final outcome of each request after at most one retry.

    Attempt 1 counts; attempt 2 counts only when attempt 1 did not succeed.
    One row per ``request_id`` with ``run, category, page, run_ts, attempts,
    ok, final_attempt, status_code, error`` and the landed payload's
    ``total_results`` and ``article_count`` when ``ok``.
    """
    return outcomes_of_parsed(parse_bodies(responses))


def outcomes_of_parsed(parsed: DataFrame) -> DataFrame:
    """``request_outcomes`` of attempts that ``parse_bodies`` has parsed. Bodies
    take no part, so they are not shuffled."""
    attempt = F.struct("ok", "status_code", "error", "total_results", "article_count")
    first = F.max(F.when(F.col("attempt") == 1, attempt)).alias("a1")
    second = F.max(F.when(F.col("attempt") == 2, attempt)).alias("a2")
    grouped = (
        parsed.where(F.col("attempt").isin(1, 2))
        .groupBy("request_id")
        .agg(
            F.max("run").alias("run"),
            F.max("category").alias("category"),
            F.max("page").alias("page"),
            F.max("run_ts").alias("run_ts"),
            first,
            second,
        )
    )
    retried = F.col("a2").isNotNull() & ~F.coalesce(F.col("a1.ok"), F.lit(False))
    final = F.when(retried, F.col("a2")).otherwise(F.col("a1"))
    return grouped.select(
        "request_id",
        "run",
        "category",
        "page",
        "run_ts",
        (F.col("a1").isNotNull().cast("int") + retried.cast("int")).alias("attempts"),
        F.coalesce(final.getField("ok"), F.lit(False)).alias("ok"),
        F.when(retried, F.lit(2)).when(F.col("a1").isNotNull(), F.lit(1)).alias("final_attempt"),
        final.getField("status_code").alias("status_code"),
        final.getField("error").alias("error"),
        F.when(final.getField("ok"), final.getField("total_results")).alias("total_results"),
        F.when(final.getField("ok"), F.coalesce(final.getField("article_count"), F.lit(0))).alias(
            "article_count"
        ),
    )


def retry_failed_fetches(responses: DataFrame) -> DataFrame:
    """Each request's final outcome after one more attempt."""
    return request_outcomes(responses).select(
        "request_id",
        "run",
        "category",
        "page",
        "attempts",
        "ok",
        "final_attempt",
        "status_code",
        "error",
    )


def run_report(responses: DataFrame) -> DataFrame:
    """Per run and category: pages, successes, attempts, articles, failures.

    ``failed_pages`` lists the pages of one run and category that never
    succeeded; its size is bounded by the pages a run requests.
    """
    return (
        request_outcomes(responses)
        .groupBy("run", "category")
        .agg(
            F.count("*").alias("pages"),
            F.count(F.when(F.col("ok"), 1)).alias("pages_ok"),
            F.sum("attempts").cast("bigint").alias("attempts"),
            F.sum(F.when(F.col("ok"), F.col("article_count")).otherwise(0))
            .cast("bigint")
            .alias("articles"),
            F.max(F.when(F.col("ok"), F.col("total_results"))).alias("total_results"),
            F.sort_array(F.collect_list(F.when(~F.col("ok"), F.col("page")))).alias(
                "failed_pages"
            ),
        )
        .select(
            "run",
            "category",
            "pages",
            "pages_ok",
            "attempts",
            (F.col("pages_ok") == F.col("pages")).alias("ok"),
            "articles",
            "total_results",
            "failed_pages",
        )
    )


def fetch_failure_summary(responses: DataFrame) -> DataFrame:
    """Attempts per run and category by outcome; the six counts sum to
    ``attempts``."""
    parsed = parse_bodies(responses)
    status = F.col("status_code")
    outcome = (
        F.when(F.col("ok"), F.lit("ok"))
        .when(status == 200, F.lit("bad_payload"))
        .when(status == 429, F.lit("rate_limited"))
        .when(status.between(500, 599), F.lit("server_error"))
        .when(status.isNull(), F.lit("no_response"))
        .otherwise(F.lit("other_status"))
    )
    counts = [
        F.count(F.when(outcome == name, 1)).alias(name)
        for name in (
            "ok",
            "bad_payload",
            "rate_limited",
            "server_error",
            "no_response",
            "other_status",
        )
    ]
    return parsed.groupBy("run", "category").agg(F.count("*").alias("attempts"), *counts)
