"""Catalogue API responses as recorded tables: one row per HTTP attempt.

Extraction reads what the API answered from ``listing_pages`` and ``detail_responses``
instead of calling it, so a run can be replayed, audited and resumed. Bodies are parsed
with declared schemas. Every grouping here is per page or per requested film, and a
year's listing is capped at ``max_pages`` pages by the API, so no group can grow with the
size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import json_object_has_key
from marquee.rules import DEFAULT_RULES, FilmRules
from marquee.schemas import DETAIL_BODY, LISTING_BODY
from marquee.session import JobFailure

CANDIDATE_FIELDS = [
    "id",
    "title",
    "original_title",
    "original_language",
    "release_date",
    "vote_count",
    "vote_average",
    "popularity",
    "genre_ids",
]
DETAIL_FIELDS = ["imdb_id", "budget", "revenue", "runtime", "genres"]


def check_payload(listing_pages: DataFrame) -> DataFrame:
    """Per recorded listing response: is the body a JSON object holding ``results``?"""
    return listing_pages.select("response_id", json_object_has_key("body", "results").alias("ok"))


def _effective(attempts: DataFrame, keys: list[str], rules: FilmRules) -> DataFrame:
    """Per key: the first attempt (by number) within the retry limit answered 200 or 404.

    ``_e`` is null when no attempt qualifies. ``_seen`` counts every recorded attempt.
    """
    usable = (
        F.col("attempt").between(1, rules.max_attempts) & F.col("status").isin(200, 404)
    )
    first = F.min(F.when(usable, F.struct("attempt", "response_id", "status", "body")))
    return attempts.groupBy(*keys).agg(first.alias("_e"), F.count("*").alias("_seen"))


def listing_pages_read(listing_pages: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Per ``(run_id, extract_year)`` with a page 1: how far paging reads, or why it fails.

    Paging starts at page 1 and stops after page p once p >= min(total_pages, max_pages),
    total_pages read from that page's body (1 when absent). ``last_page`` is that page;
    ``failure`` names the first reason the read cannot complete, else null.
    """
    pages = _effective(listing_pages, ["run_id", "extract_year", "page"], rules)
    body = F.col("_e.body")
    parsed = F.from_json(body, LISTING_BODY)
    good = (F.col("_e.status") == 200) & json_object_has_key(body, "results")
    total = F.coalesce(parsed["total_pages"], F.lit(1))
    stop = good & (F.col("page") >= F.least(total, F.lit(rules.max_pages)))
    per_year = pages.groupBy("run_id", "extract_year").agg(
        F.min(F.when(stop, F.col("page"))).alias("last_page"),
        F.min(F.when(~good | F.col("_e").isNull(), F.col("page"))).alias("_first_bad"),
        F.max(F.when(F.col("page") == 1, F.lit(True))).alias("_has_first"),
        F.count_if(good & (F.col("page") >= 1)).alias("_n_good"),
        F.collect_set(F.when(good, F.col("page"))).alias("_good_pages"),
    )
    upto = F.col("last_page")
    contiguous = F.size(F.filter("_good_pages", lambda p: (p >= 1) & (p <= upto))) == upto
    failure = (
        F.when(upto.isNull(), F.lit("paging never reaches its last page"))
        .when(F.col("_first_bad").isNotNull() & (F.col("_first_bad") <= upto),
              F.lit("a page to read has no usable response"))
        .when(~contiguous, F.lit("a page to read was never requested"))
    )
    # Pages readable in sequence from page 1: up to the first page that is bad or missing.
    first_gap = F.array_min(F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("_good_pages"), F.lit(0)) + 1),
        lambda p: ~F.array_contains(F.col("_good_pages"), p),
    ))
    read_upto = F.when(upto.isNull(), first_gap - 1).otherwise(F.least(upto, first_gap - 1))
    return per_year.filter(F.col("_has_first")).select(
        "run_id", "extract_year", "last_page", failure.alias("failure"), read_upto.alias("read_upto")
    )


def listing_candidates(listing_pages: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Candidate film records of every page read, in listing order.

    For a year whose paging fails, the pages read before the failing page are included;
    callers that must fail on such a year check ``listing_pages_read`` first.
    Columns: run_id, extract_year, page, pos_in_page, the listing fields.
    """
    plan = listing_pages_read(listing_pages, rules)
    pages = _effective(listing_pages, ["run_id", "extract_year", "page"], rules)
    read = pages.join(plan, ["run_id", "extract_year"]).filter(
        (F.col("page") >= 1) & (F.col("page") <= F.col("read_upto"))
    )
    results = F.from_json(F.col("_e.body"), LISTING_BODY)["results"]
    exploded = read.select("run_id", "extract_year", "page", F.posexplode(results).alias("pos_in_page", "r"))
    return exploded.select(
        "run_id",
        "extract_year",
        "page",
        F.col("pos_in_page").cast("int").alias("pos_in_page"),
        *[F.col("r")[c].alias(c) for c in CANDIDATE_FIELDS],
    )


def require_plan(plan: DataFrame, years: DataFrame | None = None) -> None:
    """Fail when any (run, year) of ``plan`` (limited to ``years``) cannot be read."""
    bad = plan.filter(F.col("failure").isNotNull())
    if years is not None:
        bad = bad.join(years, ["run_id", "extract_year"], "left_semi")
    rows = bad.orderBy("run_id", "extract_year").limit(5).collect()
    if rows:
        detail = "; ".join(f"run {r.run_id} year {r.extract_year}: {r.failure}" for r in rows)
        raise JobFailure(f"listing responses fail validation: {detail}")


def paged_source(listing_pages: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Candidate records in listing order; fails when any fetched year cannot be read."""
    require_plan(listing_pages_read(listing_pages, rules))
    return listing_candidates(listing_pages, rules)


def resolve_details(detail_responses: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Per ``(run_id, tmdb_id)``: the effective detail attempt and its parsed fields.

    ``_genres_key`` tells whether an answered body holds the ``genres`` key at all.
    """
    eff = _effective(detail_responses, ["run_id", "tmdb_id"], rules)
    status = F.col("_e.status")
    outcome: Column = (
        F.when(F.col("_e").isNull(), F.lit("failed"))
        .when(status == 200, F.lit("ok"))
        .otherwise(F.lit("not_found"))
    )
    ok = outcome == "ok"
    parsed = F.from_json(F.col("_e.body"), DETAIL_BODY)
    return eff.select(
        "run_id",
        "tmdb_id",
        outcome.alias("outcome"),
        F.coalesce(F.col("_e.attempt"), F.lit(rules.max_attempts)).cast("int").alias("attempts"),
        F.col("_e.response_id").alias("response_id"),
        *[F.when(ok, parsed[c]).alias(c) for c in DETAIL_FIELDS],
        F.when(ok, json_object_has_key(F.col("_e.body"), "genres")).alias("_genres_key"),
    )


def keyed_fetch(detail_responses: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """One resolved outcome per requested film: ok, not_found or failed."""
    return resolve_details(detail_responses, rules).drop("_genres_key")


def merge_detail(candidates: DataFrame, details: DataFrame) -> DataFrame:
    """Listing candidates with their detail fields; detail values win.

    Candidates whose film was not found drop out. The caller fails the run when a
    candidate's detail failed or was never requested (``_detail`` is 'failed' or null).
    """
    d = details.select(
        "run_id",
        F.col("tmdb_id").alias("id"),
        F.col("outcome").alias("_detail"),
        "imdb_id",
        "budget",
        "revenue",
        "runtime",
        F.when(F.col("_genres_key"), F.col("genres"))
        .otherwise(F.array().cast("array<struct<id:int,name:string>>"))
        .alias("genres"),
    )
    return candidates.join(d, ["run_id", "id"], "left")


def unresolved(merged: DataFrame) -> DataFrame:
    """Candidates whose detail failed or was never requested."""
    return merged.filter(F.col("_detail").isNull() | (F.col("_detail") == "failed"))


MERGED_COLUMNS = [
    "run_id",
    "extract_year",
    "page",
    "pos_in_page",
    *CANDIDATE_FIELDS,
    *DETAIL_FIELDS,
]


def found(merged: DataFrame) -> DataFrame:
    """Candidates with a found detail, in the merged column order."""
    return merged.filter(F.col("_detail") == "ok").select(*MERGED_COLUMNS)


def has_financials() -> Column:
    """Budget and revenue both present and non-zero (negative values pass)."""
    return (
        F.col("budget").isNotNull()
        & F.col("revenue").isNotNull()
        & (F.col("budget") != 0)
        & (F.col("revenue") != 0)
    )
