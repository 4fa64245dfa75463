"""Reading a dataset from the live statistics service as response rows.

A Python data source (``spark.read.format("stats_service")``) plans input
partitions that executors fetch in parallel, each following its own cursor:
data pages pass each page's ``NEXT_KEY`` back as ``startPosition`` until it is
missing or zero. Without a month list a partition covers one dataset (its
metadata request, then all its data pages). With a month list (option
``months``, a JSON object of dataset -> time codes) every dataset is split into
slices of ``months_per_partition`` months, each requested with ``cdTime`` and
paged on its own, so one very large dataset is spread over many tasks.
``fetch_extract`` runs both steps: metadata first, the window chosen from it
with Spark, then the sliced data read. Each request gets up to five attempts with waits of 1, 2,
4 and 8 seconds; every attempt is emitted as a row with the same columns as
the saved response table, so triage and unnesting run on it unchanged.

The HTTP transport is pluggable through the ``transport`` option
(``module:factory``); the factory receives the options and returns a callable
``(endpoint, params) -> (http_status, body)`` that raises ``OSError`` on a
network failure. The default transport issues HTTPS GET requests to
``base_url``. The application id is sent with every request but never written
to rows or error messages.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import itertools
import uuid
import http.client
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from statsilo.functions.envelope import OK_STATUSES, RETRY_STATUSES
from statsilo.spec import DATA_ENDPOINT, MAX_ATTEMPTS, META_ENDPOINT

SCHEMA = (
    "response_id bigint, request_id string, dataset_id string, endpoint string, "
    "start_position bigint, attempt int, http_status int, received_at timestamp, body string, "
    "slice_id string"  # one per month slice of a read; NULL where a dataset is read as a whole
)
# Request parameters carrying the scope, as the service names them.
# Codes of one dimension that a data request names; a longer list is split over several requests.
CODES_PER_REQUEST = 100
SCOPE_PARAMS = {"tab": "cdTab", "cat01": "cdCat01", "area": "cdArea"}
USER_AGENT = "statsilo-paged-reader/0.1"
_APP_ID = re.compile(r"appId=[^&\s\"'<>]*")


def redact(text: str | None) -> str | None:
    return None if text is None else _APP_ID.sub("appId=***", text)


def classify(http_status: int | None, body: str | None) -> str:
    """The service's response rules: 'ok', 'retryable' or 'fatal' (first match wins)."""
    if http_status is None or http_status == 429 or 500 <= http_status <= 599:
        return "retryable"
    if http_status != 200:
        return "fatal"
    try:
        parsed = json.loads(body) if body else None
    except ValueError:
        return "fatal"
    if not isinstance(parsed, dict) or not parsed:
        return "fatal"
    root = next(iter(parsed.values()))
    status = root.get("RESULT", {}).get("STATUS") if isinstance(root, dict) else None
    try:
        status = int(status)
    except (TypeError, ValueError):
        return "fatal"
    if status in OK_STATUSES:
        return "ok"
    if status in RETRY_STATUSES:
        return "retryable"
    return "fatal"


def next_position(body: str) -> int | None:
    """The page's cursor, or None on the last page."""
    root = next(iter(json.loads(body).values()))
    key = root.get("STATISTICAL_DATA", {}).get("RESULT_INF", {}).get("NEXT_KEY")
    try:
        key = int(key)
    except (TypeError, ValueError):
        return None
    return key or None


def http_transport(options: dict):
    """HTTPS GET against ``base_url``; returns (status, body) or raises OSError."""
    base = options["base_url"].rstrip("/")
    timeout = float(options.get("timeout_seconds", "30"))
    app_id = options.get("app_id", "")

    def get(endpoint: str, params: dict) -> tuple[int, str]:
        query = urllib.parse.urlencode({"appId": app_id, **params})
        request = urllib.request.Request(f"{base}/{endpoint}?{query}", headers={"User-Agent": USER_AGENT})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException) as err:  # also a response that breaks off
            raise OSError(redact(str(err))) from None

    return get


def fetch_with_retries(transport, endpoint: str, params: dict, backoff: float = 1.0,
                       sleep=time.sleep) -> tuple[list[tuple], str | None]:
    """Up to five attempts of one request, waiting 1, 2, 4 and 8 seconds between them.

    Returns every attempt as ``(attempt, http_status, body, received_at)`` and
    the body of the ok attempt (None when the request ended fatal or gave up).
    ``backoff`` scales the waits; a network failure counts as a retryable attempt.
    """
    attempts = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            status, body = transport(endpoint, params)
        except OSError:
            status, body = None, None
        attempts.append((attempt, status, body, dt.datetime.now(dt.timezone.utc)))
        outcome = classify(status, body)
        if outcome == "ok":
            return attempts, body
        if outcome == "fatal":
            return attempts, None
        if attempt < MAX_ATTEMPTS and backoff > 0:
            sleep(backoff * 2 ** (attempt - 1))
    return attempts, None


def _row_id(request_id: str, attempt: int) -> int:
    """A stable positive 63-bit id of one attempt of one request."""
    digest = hashlib.blake2b(f"{request_id}|{attempt}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _load_transport(options: dict):
    spec = options.get("transport")
    if not spec:
        return http_transport(options)
    module, _, factory = spec.partition(":")
    return getattr(importlib.import_module(module), factory)(options)


class DatasetPartition(InputPartition):
    """One dataset, or one slice of its months (``months`` set), with the scope codes that its data requests name."""

    def __init__(self, index: int, dataset_id: str, months: list[str] | None = None, scope: dict[str, str] | None = None, metadata: bool = True):
        super().__init__(dataset_id)
        self.scope, self.metadata = scope or {}, metadata
        self.index = index
        self.dataset_id = dataset_id
        self.months = months


class StatsServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.datasets = [d for d in self.options.get("datasets", "").split(",") if d]

    def partitions(self):
        months = json.loads(self.options["months"]) if self.options.get("months") else None
        scopes = self._scopes()
        if months is None:
            return [DatasetPartition(i * len(scopes) + k, d, None, s, metadata=k == 0)
                    for i, d in enumerate(self.datasets) for k, s in enumerate(scopes)]
        size = max(1, int(self.options.get("months_per_partition", "12")))
        parts = []
        for d in self.datasets:
            codes = sorted(months.get(d, []))
            for start in range(0, len(codes), size):
                for scope in scopes:
                    parts.append(DatasetPartition(len(parts), d, codes[start:start + size], scope))
        return parts

    def _scopes(self) -> list[dict[str, str]]:
        """The scope's codes as request parameters, at most ``codes_per_request`` of a dimension in one of them."""
        most = int(self.options.get("codes_per_request", CODES_PER_REQUEST))
        lists = []
        for dim, param in SCOPE_PARAMS.items():
            codes = [c for c in self.options.get(dim, "").split(",") if c]
            lists.append([{param: ",".join(codes[i:i + most])} for i in range(0, len(codes), most)] or [{}])
        return [{k: v for part in parts for k, v in part.items()} for parts in itertools.product(*lists)]

    def read(self, partition: DatasetPartition):
        if not isinstance(partition, DatasetPartition):
            # No datasets were planned: Spark still asks once, with no partition.
            return
        opts = self.options
        transport = _load_transport(opts)
        backoff = float(opts.get("backoff_scale", "1"))
        scope = dict(partition.scope)
        counter = [0]
        read_id = opts.get("read_id", "read")
        slice_id = None if partition.months is None and partition.metadata else f"{read_id}-{partition.dataset_id}-{partition.index}"

        def request(endpoint: str, params: dict, start: int | None):
            """All attempts of one request; returns (rows, final body or None)."""
            counter[0] += 1
            request_id = f"{read_id}-{partition.dataset_id}-{partition.index}-{counter[0]:06d}"
            attempts, body_ok = fetch_with_retries(transport, endpoint, params, backoff)
            rows = [(_row_id(request_id, k), request_id, partition.dataset_id, endpoint, start, k,
                     status, received, redact(body), slice_id) for k, status, body, received in attempts]
            return rows, body_ok

        base = {"statsDataId": partition.dataset_id}
        if partition.months is None and partition.metadata:
            rows, meta = request(META_ENDPOINT, base, None)
            yield from rows
            if meta is None or opts.get("metadata_only") == "true":
                return
        elif partition.months is not None:
            scope["cdTime"] = ",".join(partition.months)
        start = None
        while True:
            params = {**base, **scope, "metaGetFlg": "N"}
            if start is not None:
                params["startPosition"] = str(start)
            rows, page = request(DATA_ENDPOINT, params, start)
            yield from rows
            if page is None:
                return
            start = next_position(page)
            if start is None:
                return


class StatsServiceDataSource(DataSource):
    """``spark.read.format("stats_service")``: live pages of the listed datasets."""

    @classmethod
    def name(cls) -> str:
        return "stats_service"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> StatsServiceReader:
        return StatsServiceReader(self.options)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark, module: str) -> None:
    """Make a top-level package importable on executors (once per application).

    The package's ``.py`` files are zipped into a fresh folder under the
    shared checkpoint folder and added with ``SparkContext.addPyFile``.
    """
    import importlib.util
    import os
    import zipfile

    from statsilo.session import new_work_dir

    top = module.split(".")[0]
    key = (spark.sparkContext.applicationId, top)
    if key in _SHIPPED:
        return
    spec = importlib.util.find_spec(top)
    if spec is None or not spec.submodule_search_locations:
        return
    root = list(spec.submodule_search_locations)[0]
    folder = new_work_dir(spark, "pyfiles")
    if "://" in folder and not folder.startswith("file:"):
        return
    local = folder.replace("file:", "", 1)
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, f"{top}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join(top, os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def read_service(spark, datasets: list[str], scope: dict[str, list[str]],
                 months: dict[str, list[str]] | None = None, **options):
    """Response rows of every listed dataset, fetched on executors.

    ``scope`` maps 'tab', 'cat01' and 'area' to their code lists, sent with
    each data request so the service filters before paging. With ``months``
    only data pages are read, in month slices of ``months_per_partition``.
    """
    if not datasets:
        return spark.createDataFrame([], SCHEMA)
    ship_package(spark, __name__)
    if options.get("transport"):
        ship_package(spark, str(options["transport"]).partition(":")[0])
    spark.dataSource.register(StatsServiceDataSource)
    reader = (spark.read.format("stats_service").option("datasets", ",".join(datasets))
              .option("read_id", uuid.uuid4().hex[:12]))
    if months is not None:
        reader = reader.option("months", json.dumps(months))
    for dim, codes in scope.items():
        reader = reader.option(dim, ",".join(codes))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def fetch_extract(spark, datasets: list[str], scope: dict[str, list[str]], n: int = 60,
                  months_per_partition: int = 12, **options):
    """One extract of every dataset: metadata, then data pages in month slices.

    The metadata responses are read first (one partition per dataset); the
    newest ``n`` monthly codes of each catalog are chosen with Spark and only
    those codes (at most ``n`` per dataset) come back to plan the data read.
    Returns the union of both response sets.
    """
    from statsilo.operators.responses import dimension_catalog
    from statsilo.operators.scope import latest_months
    from statsilo.session import cut_lineage

    meta = cut_lineage(read_service(spark, datasets, {}, months=None, metadata_only="true", **options))
    window = latest_months(dimension_catalog(meta), n)
    # At most n codes per dataset: a bound set by the parameters, not the data.
    rows = window.select("dataset_id", "time_code").collect()
    months: dict[str, list[str]] = {}
    for r in rows:
        months.setdefault(r["dataset_id"], []).append(r["time_code"])
    data = read_service(spark, datasets, scope, months=months,
                        months_per_partition=months_per_partition, **options)
    return meta.unionByName(data)
