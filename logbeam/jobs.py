"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``access_lines.parquet``, ``log_deliveries.parquet``, ``metric_history.parquet``,
``dead_letter_history.parquet``, ``top_ip_history.parquet``) and returns a
DataFrame.  Jobs that write (loads, backfills, maintenance) put their tables
in a fresh folder under the session's ``spark.checkpoint.dir`` and return
what they wrote.
"""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam import schemas
from logbeam.functions.logformat import COMMON_FORMAT, EXTENDED_FORMAT, LogFormat
from logbeam.operators import attacks as AT
from logbeam.operators import behaviour as BH
from logbeam.operators import classify as C
from logbeam.operators import clients as CL
from logbeam.operators import concurrency as CO
from logbeam.operators import deliveries as D
from logbeam.operators import endpoints as EP
from logbeam.operators import forecast as FC
from logbeam.operators import format_drift as FD
from logbeam.operators import incidents as IN
from logbeam.operators import metrics as M
from logbeam.operators import quality as Q
from logbeam.operators import returning as RC
from logbeam.operators import routes as RO
from logbeam.operators import sessions as SE
from logbeam.operators import sharing as SH
from logbeam.operators import shifts as LS
from logbeam.operators import sketches as SK
from logbeam.plans import catch_up as CU
from logbeam.plans import daily
from logbeam.plans import erasure as ER
from logbeam.plans import late_windows as LW
from logbeam.plans import maintenance as MT
from logbeam.plans import reports as R
from logbeam.plans import reprocess as RP
from logbeam.session import fresh_work_dir, use_utc
from logbeam.sinks import conformance as CF
from logbeam.sinks.store import LogStore
from logbeam.sources.raw_logs import date_range, dates_present, lines_for_dates, require_dates
from logbeam.sources.tables import LogTables
from logbeam.streaming import jobs as ST


def _tables(spark: SparkSession, root: str) -> LogTables:
    use_utc(spark)
    return LogTables(spark, root)


def _all_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines_for_dates(_tables(spark, root).access_lines(), "all")


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return C.classify_lines(_all_lines(spark, root))


def classify_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line with its outcome: null reason when valid."""
    return C.line_outcomes(_classified(spark, root))


def extract_log_fields(spark: SparkSession, root: str) -> DataFrame:
    """The seven captured texts of every line that fits the log format."""
    return C.extracted_fields(_classified(spark, root))


def parsed_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed request events, one per valid line."""
    return C.parsed_events(_classified(spark, root))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter rows of every rejected line (no collapsing)."""
    return C.rejected_lines(_classified(spark, root))


def hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request count, error rate, mean and P95 latency, bytes per endpoint and class."""
    return M.hourly_metrics(_classified(spark, root))


# ---- metric variants -------------------------------------------------------

def endpoint_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per date, hour and endpoint: requests, failed requests, error rate."""
    return M.endpoint_error_rate(_classified(spark, root))


def hourly_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per date and hour over all endpoints: requests, error rate, exact P95, bytes."""
    return M.hourly_traffic_totals(_classified(spark, root))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact P50, P95 and P99 per hourly metric group."""
    return M.latency_percentiles(_classified(spark, root))


def sample_size_warning(spark: SparkSession, root: str) -> DataFrame:
    """Hourly metric rows flagged when fewer than 20 requests back their P95."""
    return M.sample_size_warning(M.hourly_metrics(_classified(spark, root)))


def custom_window_metrics(spark: SparkSession, root: str, width_hours: int = 1) -> DataFrame:
    """The hourly metrics with windows of a configurable number of hours."""
    return M.custom_window_metrics(_classified(spark, root), width_hours)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily metrics per UTC window date, recomputed from events."""
    return M.daily_rollup(_classified(spark, root))


def declared_aggregations(spark: SparkSession, root: str, declarations=M.DEFAULT_DECLARATIONS) -> DataFrame:
    """Hourly metrics named by a configuration list instead of fixed code."""
    return M.declared_aggregations(_classified(spark, root), declarations)


# ---- clients ---------------------------------------------------------------

def client_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each client's visits, separated by pauses of more than 30 minutes."""
    return SE.client_sessions(_classified(spark, root), fresh_work_dir(spark, "logbeam-sessions"), gap_minutes)


def returning_clients(spark: SparkSession, root: str) -> DataFrame:
    """How many clients of each log date come back on each later one, from stored summaries."""
    folder = fresh_work_dir(spark, "logbeam-clients")
    RC.client_summaries(_classified(spark, root)).write.parquet(folder)
    return RC.returning_clients(spark.read.schema("log_date string, clients binary").parquet(folder))


def attack_sequences(spark: SparkSession, root: str, min_failures: int = 3) -> DataFrame:
    """Clients that succeeded after a run of failed requests, without lines of re-delivered files."""
    lines = D.kept_lines(_all_lines(spark, root), _tables(spark, root).log_deliveries())
    return AT.attack_sequences(C.classify_lines(lines), fresh_work_dir(spark, "logbeam-attacks"), min_failures)


def shareable_events(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """The request events with client tokens instead of addresses, stored in a folder of their own.

    Tokens stay the same in all runs with the same secret ``key``. Without one, a
    new random key is used and forgotten, so nobody can link them to other runs.
    """
    folder = fresh_work_dir(spark, "logbeam-shared")
    SH.shareable_events(_classified(spark, root), key or secrets.token_bytes(32)).write.parquet(folder)
    return spark.read.parquet(folder)


def route_discovery(spark: SparkSession, root: str, most_texts: int = 50) -> DataFrame:
    """Routes behind endpoints that differ only in ids, with their traffic."""
    return RO.route_discovery(_classified(spark, root), fresh_work_dir(spark, "logbeam-routes"), most_texts)


def latency_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints that have stayed slower since some hour."""
    return LS.latency_shifts(_classified(spark, root), fresh_work_dir(spark, "logbeam-shifts"))


def format_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Shapes of lines that don't fit the format, by server."""
    return FD.format_drift_report(_classified(spark, root), _tables(spark, root).log_deliveries())


def ip_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per date and client address: requests, endpoints, mean latency, errors, bytes."""
    return CL.ip_activity(_classified(spark, root))


def top_ips(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each date's busiest client addresses."""
    return CL.top_ips(_classified(spark, root), n)


def bot_ip_hours(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    """Client addresses with at least ``threshold`` requests in one hour window."""
    return CL.bot_ip_hours(_classified(spark, root), threshold)


# ---- quality ---------------------------------------------------------------

def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the counters a daily run reports."""
    return Q.run_summary(_classified(spark, root))


def rejection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per date, lines in, valid, rejected and the rejection percentage."""
    return Q.rejection_rate(_classified(spark, root))


def coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per date, distinct endpoints and hour windows with valid requests."""
    return Q.coverage_counts(_classified(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per date, whether a load may proceed."""
    return Q.quality_gate(_classified(spark, root))


def rejection_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per date and full reason, rejected lines and their share."""
    return Q.rejection_breakdown(_classified(spark, root))


def rejection_health_band(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the rejection rate and its health band."""
    return Q.rejection_health_band(_classified(spark, root))


def rejection_rate_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose rejection rate stands out against the previous week."""
    return Q.rejection_rate_anomaly(_classified(spark, root))


def server_rejection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Rejection rate and reason mix per server and date."""
    return Q.server_rejection_rate(_classified(spark, root), _tables(spark, root).log_deliveries())


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per date, valid lines written for another date or landing in another window date."""
    return Q.late_line_report(_classified(spark, root))


def hour_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the UTC hours without any valid request."""
    return Q.hour_coverage_gaps(_classified(spark, root))


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines repeated on the same date."""
    return Q.duplicate_line_report(_all_lines(spark, root), f"{fresh_work_dir(spark, 'logbeam-repeats')}/hashes")


# ---- endpoints -------------------------------------------------------------

def endpoint_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per date and endpoint: requests, clients, bytes, error rate, mean latency."""
    return EP.endpoint_daily_traffic(_classified(spark, root))


def method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per date, endpoint and method: requests and share."""
    return EP.method_mix(_classified(spark, root))


def status_code_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per date and status code: requests and share of the day."""
    return EP.status_code_distribution(_classified(spark, root))


def top_endpoints_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each date's ten busiest endpoints."""
    return EP.top_endpoints_daily(_classified(spark, root))


def slowest_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Each date's ten endpoints with the highest P95 among those with 20+ requests."""
    return EP.slowest_endpoints(_classified(spark, root))


def latency_regression(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each endpoint's daily P95."""
    return EP.latency_regression(_classified(spark, root))


def error_spike_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hour windows whose error rate jumps three SDs above the endpoint's prior week."""
    return EP.error_spike_windows(_classified(spark, root))


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Outages: adjacent hours in which an endpoint failed too often."""
    return IN.incident_report(_classified(spark, root))


def endpoint_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints that differ only by case, trailing slash or percent-encoding."""
    return EP.endpoint_spelling_variants(_classified(spark, root))


# ---- deliveries ------------------------------------------------------------

def skip_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Which delivery of repeated file content counts."""
    t = _tables(spark, root)
    return D.skip_duplicate_deliveries(t.log_deliveries(), t.access_lines())


def missing_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Server-days whose file never arrived or arrived empty."""
    t = _tables(spark, root)
    return D.missing_log_files(t.log_deliveries(), t.access_lines())


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long after its day each file arrived."""
    return D.delivery_lag(_tables(spark, root).log_deliveries())


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Per server and hour, the most requests in progress at one instant, without lines of re-delivered files."""
    deliveries = _tables(spark, root).log_deliveries()
    return CO.peak_concurrency(C.classify_lines(D.kept_lines(_all_lines(spark, root), deliveries)), deliveries)


# ---- stored tables ---------------------------------------------------------

def metrics_by_time_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stored metric rows in an inclusive window range."""
    return R.metrics_by_time_range(_tables(spark, root).metric_history(), start, end)


def metrics_by_endpoint(spark: SparkSession, root: str, endpoint: str = "/api/v2/checkout") -> DataFrame:
    """Stored metric rows of one endpoint."""
    return R.metrics_by_endpoint(_tables(spark, root).metric_history(), endpoint)


def metrics_by_status(spark: SparkSession, root: str, category: str = "5xx") -> DataFrame:
    """Stored metric rows of one status class."""
    return R.metrics_by_status(_tables(spark, root).metric_history(), category)


def metrics_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten stored metric rows."""
    return R.metrics_preview(_tables(spark, root).metric_history())


def busiest_ips(spark: SparkSession, root: str) -> DataFrame:
    """The five largest stored top-IP rows."""
    return R.busiest_ips(_tables(spark, root).top_ip_history())


def stored_rejection_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Stored dead letters per reason, most frequent first."""
    return R.stored_rejection_breakdown(_tables(spark, root).dead_letter_history())


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three stored tables."""
    t = _tables(spark, root)
    return R.table_row_counts(
        {
            "metric_history": t.metric_history(),
            "dead_letter_history": t.dead_letter_history(),
            "top_ip_history": t.top_ip_history(),
        }
    )


def metrics_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Differences between stored metrics and metrics recomputed from the raw lines."""
    t = _tables(spark, root)
    present = dates_present(lines_for_dates(t.access_lines(), "all"))
    shared = dates_present(t.metric_history().filter(F.col("log_date").isin(present)))
    stored = t.metric_history().filter(F.col("log_date").isin(shared))
    return R.metrics_reconciliation(stored, M.hourly_metrics(C.classify_lines(lines_for_dates(t.access_lines(), shared))))


def late_overwrite_audit(spark: SparkSession, root: str) -> DataFrame:
    """Metric keys produced by more than one log date."""
    return R.late_overwrite_audit(M.hourly_metrics(_classified(spark, root)))


# ---- loads -----------------------------------------------------------------

def _seeded_store(spark: SparkSession, root: str, metrics=True, dead_letters=True, top_ips=True) -> LogStore:
    """A new store under the checkpoint folder holding the stored history tables."""
    t = _tables(spark, root)
    store = LogStore(spark, fresh_work_dir(spark, "logbeam-store"))
    store.seed(
        t.metric_history() if metrics else None,
        t.dead_letter_history() if dead_letters else None,
        t.top_ip_history() if top_ips else None,
    )
    return store


def _now():
    return F.lit(daily.now_utc()).cast("timestamp_ntz")


# Jobs that load take the ``store`` to load into. Without one they start a new
# store from the history tables of the folder.

def upsert_hourly_metrics(spark: SparkSession, root: str, store: LogStore | None = None) -> DataFrame:
    """The stored metric table after merging the hourly metrics of every log date."""
    store = store or _seeded_store(spark, root, dead_letters=False, top_ips=False)
    store.upsert_metrics(M.hourly_metrics(_classified(spark, root)), _now(), "all-dates")
    return store.metrics()


def append_new_rejects(spark: SparkSession, root: str, store: LogStore | None = None) -> DataFrame:
    """The stored dead-letter table after adding every rejected line not yet stored."""
    store = store or _seeded_store(spark, root, metrics=False, top_ips=False)
    store.append_dead_letters(C.rejected_lines(_classified(spark, root)), _now(), "all-dates")
    return store.dead_letters()


def replace_top_ips_day(spark: SparkSession, root: str, store: LogStore | None = None) -> DataFrame:
    """The stored top-IP table after replacing each loaded date's list."""
    store = store or _seeded_store(spark, root, metrics=False, dead_letters=False)
    store.replace_top_ips(CL.top_ips(_classified(spark, root), 10), _now())
    return store.top_ips()


def latest_log_date(spark: SparkSession, root: str) -> str:
    """The most recent partition date present (one aggregate row)."""
    t = _tables(spark, root).access_lines()
    row = t.agg(F.max(F.make_date("year", "month", "day")).alias("d")).collect()[0]
    return row["d"].isoformat()


def daily_log_load(spark: SparkSession, root: str, date=None, fmt: LogFormat = COMMON_FORMAT,
                   store: LogStore | None = None) -> DataFrame:
    """One day's load into the stored tables; returns its summary row.

    ``date`` defaults to the most recent date present in the line table.
    """
    date = date or latest_log_date(spark, root)
    store = store or _seeded_store(spark, root)
    lines = lines_for_dates(_tables(spark, root).access_lines(), [date])
    return daily.load_dates(spark, lines, store, [date], fmt=fmt)


def backfill_log_dates(spark: SparkSession, root: str, first=None, last=None, fmt: LogFormat = COMMON_FORMAT,
                       store: LogStore | None = None) -> DataFrame:
    """Loads a range of dates (default: every date present) as sequential daily runs."""
    t = _tables(spark, root)
    if first is None and last is None:
        days = dates_present(lines_for_dates(t.access_lines(), "all"))
    elif first is None or last is None:
        raise ValueError("give both ends of the range, or neither")
    else:
        days = date_range(first, last)
    store = store or _seeded_store(spark, root)
    lines = lines_for_dates(t.access_lines(), days)
    return daily.load_dates(spark, lines, store, days, fmt=fmt)


def catch_up_load(spark: SparkSession, root: str, store: LogStore | None = None) -> DataFrame:
    """Loads the dates that were never loaded or got files since; one row per date."""
    t = _tables(spark, root)
    store = store or _seeded_store(spark, root)
    return CU.catch_up(spark, lines_for_dates(t.access_lines(), "all"), t.log_deliveries(), store)


def reprocess_format_change(spark: SparkSession, root: str, fmt: LogFormat = EXTENDED_FORMAT, dates="all",
                            store: LogStore | None = None) -> DataFrame:
    """Reloads dates with a corrected line format; one row per date says what that changed."""
    store = store or _seeded_store(spark, root)
    return RP.reprocess(spark, lines_for_dates(_tables(spark, root).access_lines(), dates), store, fmt)


def repair_late_windows(spark: SparkSession, root: str, store: LogStore | None = None) -> DataFrame:
    """Completes the stored metrics of hours whose lines lie in files of several dates; returns those rows.

    Without a ``store``, every log date is loaded into a new one first.
    """
    if store is None:
        store = _seeded_store(spark, root, dead_letters=False, top_ips=False)
        upsert_hourly_metrics(spark, root, store)
    return LW.repair_late_windows(_classified(spark, root), store)


def erase_client_data(spark: SparkSession, root: str, addresses: tuple[str, ...] = ("100.64.23.7",)) -> DataFrame:
    """Takes addresses out of lines, dead letters and top lists; counts what changed per table and date.

    Dates with an address are rewritten in a new folder, and the given tables stay as they are.
    """
    t = _tables(spark, root)
    work = fresh_work_dir(spark, "logbeam-erased")
    erased = {
        "access_lines": ER.erase_from_lines(_all_lines(spark, root), addresses, f"{work}/access_lines"),
        "dead_letter_history": ER.erase_from_dead_letters(t.dead_letter_history(), addresses, f"{work}/dead_letter_history"),
        "top_ip_history": ER.erase_from_top_ips(t.top_ip_history(), addresses, f"{work}/top_ip_history"),
    }
    first, *rest = (table.changes.select(F.lit(name).alias("table_name"), "*") for name, table in erased.items())
    return reduce(DataFrame.unionByName, rest, first)


# ---- sketches --------------------------------------------------------------

def approx_hourly_p95(spark: SparkSession, root: str) -> DataFrame:
    """Hourly P95 per metric group from bounded KLL sketches (exact for small groups)."""
    return SK.approx_hourly_p95(_classified(spark, root))


def approx_distinct_ips(spark: SparkSession, root: str) -> DataFrame:
    """Per date and endpoint, HLL estimates of distinct client addresses."""
    return SK.approx_distinct_ips(_classified(spark, root))


def approx_heavy_hitter_ips(spark: SparkSession, root: str) -> DataFrame:
    """Addresses with at least 1% of a date's valid requests."""
    return SK.approx_heavy_hitter_ips(_classified(spark, root))


def hourly_latency_sketches(spark: SparkSession, root: str) -> DataFrame:
    """One mergeable latency sketch per hour window and endpoint, for storing beside the metrics."""
    return SK.hourly_latency_sketches(_classified(spark, root))


def sketch_daily_p95_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily P95 per endpoint merged from stored hourly latency sketches.

    The sketches of every log date are stored first. Where daily loads keep
    them already, pass ``LogStore.latency_sketches()`` to the same operator.
    """
    store = LogStore(spark, fresh_work_dir(spark, "logbeam-store"))
    store.replace_latency_sketches(SK.hourly_latency_sketches(_classified(spark, root), "log_date"))
    return SK.sketch_daily_p95_rollup(store.latency_sketches())


# ---- streaming -------------------------------------------------------------

def _stream_source(spark: SparkSession, root: str) -> DataFrame:
    """The line table as a stream."""
    use_utc(spark)
    return ST.stream_lines_from_table(spark, LogTables(spark, root).path("access_lines"))


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly metrics kept up to date as lines stream in (run here until the input is drained)."""
    work = fresh_work_dir(spark, "logbeam-stream")
    query, table = ST.streaming_hourly_metrics(spark, _stream_source(spark, root), f"{work}/metrics", f"{work}/ckpt")
    _finish(query)
    return table.read().drop("window_date", "error_count")


def streaming_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters written as lines stream in, at most once per line and date."""
    work = fresh_work_dir(spark, "logbeam-stream")
    stored = _tables(spark, root).dead_letter_history()
    query, table = ST.streaming_dead_letters(
        spark, _stream_source(spark, root), stored, f"{work}/dead_letters", f"{work}/ckpt"
    )
    _finish(query)
    return stored.unionByName(table.read().select(*stored.columns))


def streaming_rejection_alert(spark: SparkSession, root: str) -> DataFrame:
    """Server-dates whose rejection rate is above 5%, maintained as lines stream in."""
    work = fresh_work_dir(spark, "logbeam-stream")
    query, table = ST.streaming_rejection_alert(
        spark, _stream_source(spark, root), _tables(spark, root).log_deliveries,
        f"{work}/alerts", f"{work}/alert_log", f"{work}/ckpt",
    )
    _finish(query)
    return table.read()


def streaming_error_rate_alert(spark: SparkSession, root: str) -> DataFrame:
    """Hour windows whose endpoint error rate exceeds 25% with 20+ requests, kept up to date."""
    work = fresh_work_dir(spark, "logbeam-stream")
    query, table = ST.streaming_error_rate_alert(
        spark, _stream_source(spark, root), f"{work}/alerts", f"{work}/alert_log", f"{work}/ckpt"
    )
    _finish(query)
    return table.read().drop("window_date")


def error_alert_log(spark: SparkSession, root: str) -> DataFrame:
    """Every window whose error rate ever exceeded 25%, with the file that raised the alert."""
    work = fresh_work_dir(spark, "logbeam-stream")
    deliveries = _tables(spark, root).log_deliveries
    _finish(ST.error_alert_log(spark, _stream_source(spark, root), deliveries, f"{work}/alert_log", f"{work}/ckpt"))
    return ST.read_error_alert_log(spark, f"{work}/alert_log")


# ---- parsing variants, search and raw maintenance --------------------------

def multi_format_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every line against the project's format, then the same with referrer and user agent."""
    return C.multi_format_outcomes(_all_lines(spark, root))


def raw_event_search(spark: SparkSession, root: str, ip: str = "100.64.23.7",
                     start: str = "2025-09-17 14:00:00", end: str = "2025-09-17 16:00:00") -> DataFrame:
    """Valid events of one client address in a UTC time range, whatever file date."""
    return C.raw_event_search(_all_lines(spark, root), ip, start, end)


def ingest_day_partition(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Raw lines of the requested dates (default: every date present), blank lines included."""
    t = _tables(spark, root).access_lines()
    if dates is None:
        dates = dates_present(lines_for_dates(t, "all"))
    lines = lines_for_dates(t, dates, extra=())
    require_dates(lines, dates)
    return lines


def hourly_raw_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines rewritten into partitions by log date and event hour; returns what was written."""
    out = f"{fresh_work_dir(spark, 'logbeam-hourly')}/lines"
    MT.write_hourly_partitions(_all_lines(spark, root), out)
    return spark.read.schema("value string, log_date string, hour int").parquet(out).select("value", "log_date", "hour")


def retention_purge(spark: SparkSession, root: str, as_of: str = "2025-10-15") -> DataFrame:
    """Applies the retention policy into a new folder and reports rows before, removed and kept."""
    t = _tables(spark, root)
    lines = lines_for_dates(t.access_lines(), "all")
    MT.apply_retention(lines, t.dead_letter_history(), t.metric_history(),
                       fresh_work_dir(spark, "logbeam-retention"), as_of)
    return R.retention_counts(t.access_lines(), t.dead_letter_history(), t.metric_history(), as_of)


# ---- stored-table checks ---------------------------------------------------

def conform_stored_schema(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared types, required columns and keys in the stored tables."""
    t = _tables(spark, root)
    parts = [
        CF.conformance(t.metric_history(), "metric_history", schemas.HOURLY_METRICS_TABLE, schemas.HOURLY_METRICS_KEY),
        CF.conformance(t.dead_letter_history(), "dead_letter_history", schemas.DEAD_LETTER_TABLE,
                       schemas.DEAD_LETTER_KEY),
        CF.conformance(t.top_ip_history(), "top_ip_history", schemas.TOP_IPS_TABLE, schemas.TOP_IPS_KEY),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---- planning and behaviour ------------------------------------------------

def traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next day's hourly requests per endpoint from stored and recomputed hourly metrics."""
    t = _tables(spark, root)
    latest = dt.date.fromisoformat(latest_log_date(spark, root))
    # Four weeks, and one more day whose file may hold the first requests of the next.
    first = latest - dt.timedelta(days=28)
    lines = lines_for_dates(t.access_lines(), date_range(first, latest))
    stored = t.metric_history().filter(F.col("window_start") >= F.lit(first))
    counts = FC.hourly_requests(stored, M.hourly_metrics(C.classify_lines(lines)))
    return FC.forecast_next_day(counts, latest + dt.timedelta(days=1))


def ip_behavior_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Client addresses grouped by behaviour into bot, scanner and human profiles."""
    return BH.ip_behavior_clusters(_classified(spark, root))
