"""Search-API pages -> Bronze records.

Fetching is outside Spark (``fetch_pages`` takes the caller's page fetcher);
everything after it works on the table of fetched pages: choosing each
page's final attempt, keeping pages 1..4 up to the first bad one, and
flattening results.  Bodies are parsed once into VARIANT and fields are read
with typed accessors, so a result whose field has an unexpected type yields
NULL instead of failing the batch.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import API_SOURCE, INGEST_COUNTRIES, MAX_PAGES, PAYLOAD_FIELDS
from kestrel.functions.json import field, json_type, number_or_null, string_or_null, strict_object

PAGE_COLUMNS = ("run_id", "country", "page", "fetch_id", "fetched_at", "n_results")


def _parsed(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_body", strict_object(F.col("body")))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Each (run, page)'s final row: greatest attempt, then latest fetch, then greatest fetch_id."""
    order = F.struct(F.col("attempt").alias("a"), F.col("fetched_at").alias("t"),
                     F.col("fetch_id").alias("f"))
    cols = [c for c in pages.columns if c not in ("run_id", "page")]
    return (pages.groupBy("run_id", "page").agg(F.max_by(F.struct(*cols), order).alias("o"))
            .select("run_id", "page", "o.*"))


def paged_source(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages that count: 1..max_pages of each run, up to the first missing, failed,
    unreadable or empty page.

    A page p is kept when it and every page before it succeeded, i.e. when
    the running count of good pages up to p equals p.
    """
    out = _parsed(page_outcomes(pages.where(F.col("page").between(1, max_pages))))
    results = F.try_variant_get(F.col("_body"), "$.results", "array<variant>")
    good = (F.col("status") == 200) & F.coalesce(F.size(results) > 0, F.lit(False))
    scored = out.withColumn("_good", good).withColumn("_results", results)
    w = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    run_good = F.sum(F.when(F.col("_good"), 1).otherwise(0)).over(w)
    kept = scored.withColumn("_run_good", run_good).where(
        F.col("_good") & (F.col("_run_good") == F.col("page")))
    return kept.select("run_id", "country", F.col("page").cast("int").alias("page"), "fetch_id",
                       "fetched_at", F.size("_results").cast("bigint").alias("n_results"),
                       "_results")


def flatten_results(kept: DataFrame) -> DataFrame:
    """One row per result element of kept pages, with Bronze's flat business fields.

    company: an object's display_name ("" if absent), a string as is.
    location: an object's display_name ("" if absent) with city the last
    area element (else the display name); a string as is with no city.
    """
    el = kept.select("run_id", "country", "fetch_id", "fetched_at",
                     F.posexplode("_results").alias("pos", "e"))
    e = F.col("e")
    comp, loc = field(e, "company"), field(e, "location")
    ct, lt = json_type(comp), json_type(loc)
    comp_name = F.coalesce(string_or_null(field(comp, "display_name")), F.lit(""))
    loc_name = F.coalesce(string_or_null(field(loc, "display_name")), F.lit(""))
    area = F.try_variant_get(loc, "$.area", "array<string>")
    last_area = F.when(F.size(area) > 0, F.element_at(area, -1))
    idv = field(e, "id")
    id_type = json_type(idv)
    id_text = (F.when(id_type.isin("string", "number"), F.try_variant_get(idv, "$", "string"))
               .when(id_type.isin("boolean", "array", "object"), F.to_json(idv)))
    return el.select(
        "run_id", "country", "fetch_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        id_text.alias("id"),
        string_or_null(field(e, "title")).alias("title"),
        F.when(ct == "object", comp_name).when(ct == "string", F.try_variant_get(comp, "$", "string"))
        .alias("company"),
        string_or_null(field(e, "description")).alias("description"),
        F.when(lt == "object", loc_name).when(lt == "string", F.try_variant_get(loc, "$", "string"))
        .alias("location"),
        F.when(lt == "object", F.coalesce(last_area, loc_name)).alias("city"),
        number_or_null(field(e, "salary_min")).alias("salary_min"),
        number_or_null(field(e, "salary_max")).alias("salary_max"),
        string_or_null(field(e, "redirect_url")).alias("redirect_url"),
        F.to_json(e).alias("payload"))


def run_starts(pages: DataFrame) -> DataFrame:
    """First fetch time of each run and its UTC date."""
    return pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_started_at")) \
        .withColumn("run_date", F.to_date("run_started_at"))


def iso_utc(ts) -> F.Column:
    """ISO-8601 text with +00:00; microseconds only when not zero (like datetime.isoformat)."""
    micros = F.date_format(ts, "SSSSSS")
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(""),
                    F.lit("+00:00"))


def ingest_rows(pages: DataFrame, dates=None, source: str = API_SOURCE) -> DataFrame:
    """Bronze records of the runs that started on each run date, stamped with lineage."""
    starts = run_starts(pages)
    if dates is not None:
        starts = starts.where(F.col("run_date").isin(*[F.lit(d).cast("date") for d in dates]))
    kept = paged_source(pages.join(starts.select("run_id"), "run_id", "left_semi"))
    flat = flatten_results(kept).join(starts, "run_id")
    return flat.select(
        *PAYLOAD_FIELDS,
        F.col("country").alias("_country"), F.lit(source).alias("_source"),
        iso_utc(F.col("run_started_at")).alias("_ingested_at"),
        F.concat_ws("/", F.lit(source), F.col("country"),
                    F.concat(F.date_format("run_date", "yyyy-MM-dd"), F.lit(".json"))).alias("source_key"),
        F.col("run_date").alias("batch_date"), "payload")


def ingestion_summary(landed: DataFrame, run_dates: DataFrame,
                      countries=INGEST_COUNTRIES) -> DataFrame:
    """Rows landed per run date and configured country, zeros included."""
    grid = run_dates.select(F.col("run_date").alias("date")).distinct().select(
        "date", F.explode(F.array(*[F.lit(c) for c in countries])).alias("country"))
    counts = landed.groupBy(F.col("batch_date").alias("date"), F.col("_country").alias("country")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, ["date", "country"], "left") \
        .select("date", "country", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))


def page_fetch_health(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Daily fetch health per country: runs, requests, retries, failures, unreadable bodies, kept results."""
    p = _parsed(pages)
    daily = p.groupBy("country", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.count_if((F.col("status") == 200) & F.col("_body").isNull()).alias("unreadable"))
    starts = run_starts(pages)
    kept = (paged_source(pages, max_pages).join(starts, "run_id")
            .groupBy("country", F.col("run_date").alias("fetch_date"))
            .agg(F.sum("n_results").alias("kept_results")))
    return daily.join(kept, ["country", "fetch_date"], "left").select(
        "country", "fetch_date", "runs", "requests", "retries", "failed", "unreadable",
        F.coalesce("kept_results", F.lit(0).cast("bigint")).alias("kept_results"))


def payload_schema_drift(pages: DataFrame, known=PAYLOAD_FIELDS) -> DataFrame:
    """Per top-level result field: elements containing it and counts per JSON type."""
    p = _parsed(pages.where(F.col("status") == 200)).where(F.col("_body").isNotNull())
    el = p.select(F.explode(F.try_variant_get(F.col("_body"), "$.results", "array<variant>")).alias("e"))
    kv = el.select(F.explode(F.try_variant_get(F.col("e"), "$", "map<string,variant>"))
                   .alias("field", "v"))
    t = json_type(F.col("v"))
    return kv.groupBy("field").agg(
        F.count(F.lit(1)).alias("elements"),
        *[F.count_if(t == name).alias(f"n_{name}")
          for name in ("null", "string", "number", "object", "array", "boolean")]
    ).withColumn("in_bronze", F.col("field").isin(*known))


RETRY_STATUS = (429, 500, 502, 503, 504)


def crawl(fetch: Callable[[int], tuple[int, str | None]], max_pages: int = MAX_PAGES, retries: int = 3,
          wait: Callable[[float], None] = time.sleep, first_wait: float = 1.0) -> Iterator[tuple]:
    """Ask for pages 1, 2, ... in order; yield (page, attempt, status, body, last) for every request.

    ``fetch(page)`` gives status and body, or raises OSError when the connection fails; the status
    is then None.  Failed connections and RETRY_STATUS are tried again, up to ``retries`` times,
    each time after twice the wait.  ``last`` marks a page's final answer.  The crawl ends after the
    first page whose final answer holds no results.
    """
    for page in range(1, max_pages + 1):
        for attempt in range(1, retries + 2):
            try:
                status, body = fetch(page)
            except OSError:
                status, body = None, None
            last = attempt > retries or status is not None and status not in RETRY_STATUS
            yield page, attempt, status, body, last
            if last:
                break
            wait(first_wait * 2 ** (attempt - 1))
        if status != 200 or not count_results(body):
            return


def fetch_pages(spark, requests: DataFrame, fetch_page: Callable[[str, str, int], tuple[int, str]],
                max_pages: int = MAX_PAGES, retries: int = 3, wait: Callable[[float], None] = time.sleep) -> DataFrame:
    """Call the search API for each (run_id, country, query) request row.

    ``fetch_page(country, query, page) -> (status, body)`` is the caller's
    HTTP client; see ``crawl`` for retries.  Requests are
    spread over tasks, so those of one country fetch in parallel too.  Output rows follow
    the api_pages layout, one per attempt; a failed connection has no status.
    """
    schema = ("fetch_id bigint, run_id bigint, country string, query string, page int, "
              "attempt int, status int, fetched_at timestamp, body string")

    def run(batches):
        for pdf in batches:
            out = []
            for req in pdf.itertuples(index=False):
                for page, attempt, status, body, _ in crawl(lambda page: fetch_page(req.country, req.query, page), max_pages, retries, wait):
                    out.append((req.run_id * 100 + page * 10 + attempt, req.run_id, req.country, req.query, page, attempt, status,
                                _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), body))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")]).astype({"status": "Int32"})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))   # given outright, or so few rows would be merged into one task
    return requests.repartition(tasks, "run_id").mapInPandas(run, schema)


def replay_crawl(pages: DataFrame, max_pages: int = MAX_PAGES, retries: int = 3) -> DataFrame:
    """What a crawl of each run gets when ``pages`` answers in the place of the search API.

    The k-th request for a page gets the row with attempt k, of several the one with the greatest
    fetch_id; without such a row the connection fails.  One row per page asked for: requests, the
    last status, whether the page is kept and its number of results.  Only the answers that a
    crawl can ask for are gathered, so a run is never more than a few rows.
    """
    asked = pages.where(F.col("page").between(1, max_pages) & F.col("attempt").between(1, retries + 1))
    answers = asked.groupBy("run_id", "page", "attempt").agg(F.max_by(F.struct("status", "body"), "fetch_id").alias("answer"))
    runs = (pages.select("run_id").distinct().join(
        answers.groupBy("run_id").agg(F.collect_list(F.struct("page", "attempt", "answer.*")).alias("answers")), "run_id", "left"))

    def run(batches):
        for frame in batches:
            out = []
            for run_id, found in zip(frame["run_id"], frame["answers"]):
                known = {(a["page"], a["attempt"]): (a["status"], a["body"]) for a in (found if found is not None else ())}
                requests = Counter()

                def fetch(page):
                    requests[page] += 1
                    if (page, requests[page]) not in known:
                        raise ConnectionError(page)
                    return known[page, requests[page]]

                for page, attempt, status, body, last in crawl(fetch, max_pages, retries, wait=lambda seconds: None):
                    if last:
                        results = count_results(body) if status == 200 else 0
                        out.append((run_id, page, attempt, status, results > 0, results))
            yield pd.DataFrame(out, columns=["run_id", "page", "requests", "status", "kept", "results"]).astype({"status": "Int32"})

    return runs.mapInPandas(run, "run_id bigint, page int, requests bigint, status int, kept boolean, results bigint")


def count_results(body: str | None) -> int:
    """Elements of a readable page's results array; 0 for any other body."""
    try:
        parsed = json.loads(body) if body else None
    except ValueError:
        return 0
    results = parsed.get("results") if isinstance(parsed, dict) else None
    return len(results) if isinstance(results, list) else 0
