"""Live feed readers as Spark Python data sources.

``trade_feed`` reads trades of the paged market-data service with one input
partition per (symbol, UTC day), or per symbol if no end is given, so paging runs on executors in parallel; the
partition's symbol is attached to every row.  ``match_feed`` reads the matches
of each competition with one partition per competition and an optional pause
between calls per partition (the service's quota is shared, so keep the number
of concurrent partitions in line with it).

Responses are fetched by a transport: HTTPS through the standard library by
default, or ``replay``: JSON responses landed earlier under a folder, keyed by
partition and page token, which also makes the readers testable offline.
Credentials are read on the executors from environment variables: the option
``headers`` maps request header names to the names of those variables (JSON),
so no secret ever travels in the options or the plan.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import re
import tempfile
import time
import urllib.parse
import urllib.request
import zipfile
from collections.abc import Callable, Iterator

import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Fetch = Callable[[dict], dict]

TRADE_ROW = "symbol string, c array<string>, i bigint, p double, s bigint, t string, x string, z string, u string"
TRADE_FIELDS = ["c", "i", "p", "s", "t", "x", "z", "u"]


def page_through(fetch: Fetch, params: dict, items: str) -> Iterator[dict]:
    """Yield the elements of ``items`` of every page, following ``next_page_token``.

    A page whose list is null or empty adds nothing but paging continues; paging
    stops when the token is null or empty.  A token that comes back a second time
    would repeat pages forever and is an error.
    """
    token = None
    seen: set[str] = set()
    while True:
        page = fetch({**params, "page_token": token} if token else dict(params))
        yield from page.get(items) or []
        token = page.get("next_page_token")
        if not token:
            return
        if token in seen:
            raise RuntimeError(f"page token {token} came back for {params}")
        seen.add(token)


def http_fetch(url: str, headers: dict[str, str], timeout: float = 60.0) -> Fetch:
    """A transport that GETs ``url`` with the query parameters and fails on any status but 200."""

    def fetch(params: dict) -> dict:
        request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers)
        with urllib.request.urlopen(request, timeout=timeout) as response:
            if response.status != 200:
                raise RuntimeError(f"{url} answered {response.status}")
            return json.loads(response.read().decode("utf-8"))

    return fetch


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI (``file:``, ``hdfs:``, ``s3:`` ...) and the path in it."""
    return pafs.FileSystem.from_uri(folder if ":" in folder.split("/")[0] else os.path.abspath(folder))


def replay_fetches(folder: str, partition_key: str, items: str) -> list[Fetch]:
    """A transport for each landed request of a partition, reading its responses instead of calling the service.

    Responses lie as Spark writes them with ``partitionBy("partition")``:
    ``<folder>/partition=<key>/part-*`` holding JSON lines ``{"request": <id>, "token":
    <page token or "first">, "response": {...}}``.  Without ``request``, all lines belong
    to one.  The files are indexed once and each page is read when requested, so
    memory holds one page at a time.  A token whose page never landed reads as an
    empty last page; a missing folder or first page is an error.
    """
    files, root = _file_system(folder)
    where = f"{root}/partition={partition_key}"
    index: dict[str, dict[str, tuple[str, int]]] = {}
    for path in sorted(i.path for i in files.get_file_info(pafs.FileSelector(where)) if i.base_name.startswith("part-")):
        with io.BufferedReader(files.open_input_file(path)) as handle:
            offset = 0
            for line in handle:
                if line.strip():
                    landed = json.loads(line)
                    index.setdefault(str(landed.get("request", "")), {}).setdefault(landed["token"], (path, offset))
                offset += len(line)

    def of_request(pages: dict[str, tuple[str, int]]) -> Fetch:
        def fetch(params: dict) -> dict:
            token = params.get("page_token") or "first"
            if token not in pages:
                return {items: [], "next_page_token": None}
            path, offset = pages[token]
            with io.BufferedReader(files.open_input_file(path)) as handle:
                handle.seek(offset)
                return json.loads(handle.readline())["response"]

        return fetch

    if not index or any("first" not in pages for pages in index.values()):
        raise FileNotFoundError(f"no first page landed for a request under {where}")
    return [of_request(index[request]) for request in sorted(index)]


def paced_fetch(fetch: Fetch, pause: float) -> Fetch:
    """``fetch`` that waits ``pause`` seconds after each call."""

    def paced(params: dict) -> dict:
        page = fetch(params)
        time.sleep(pause)
        return page

    return paced


def _headers(options: dict) -> dict[str, str]:
    """Request headers whose values come from the executor environment variables named in ``headers``."""
    return {header: os.environ[variable] for header, variable in json.loads(options.get("headers", "{}")).items()}


def utc_days(start: str, end: str | None = None) -> list[tuple[str, str | None]]:
    """[start, end) cut at UTC midnights; the given bounds keep their text and so every digit.

    Without ``end`` there is one open range, up to now.
    """
    if not end:
        return [(start, None)]
    instant = lambda text: dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    lo, hi = instant(start), instant(end)
    if hi < lo or start == end:
        return []
    days = range(1, (hi.date() - lo.date()).days + 1)
    cuts = [f"{lo.date() + dt.timedelta(days=n)}T00:00:00Z" for n in days]
    if cuts and instant(cuts[-1]) == hi and not re.search(r"[.]\d*[1-9]", end):
        cuts.pop()  # the range ends at midnight sharp
    bounds = [start, *cuts, end]
    return list(zip(bounds[:-1], bounds[1:], strict=True))


def starts_option(next_starts: DataFrame) -> str:
    """The ``starts`` option from one row per symbol: ``symbol`` and ``next_start``."""
    return json.dumps({r["symbol"]: r["next_start"] for r in next_starts.collect()})


class TradeFeedDataSource(DataSource):
    """Options: ``symbols`` (comma separated) and ``start``, and ``starts``: a JSON object with
    own starts of some symbols, such as the nanosecond after their latest stored trade.  Without
    ``end`` everything up to now is read.  ``pause_seconds`` waits between page calls.  Pages
    come from ``url`` with ``headers``, or from ``replay``, a folder of landed responses; replay
    without symbols reads the whole folder."""

    @classmethod
    def name(cls) -> str:
        return "trade_feed"

    def schema(self) -> str:
        return TRADE_ROW

    def reader(self, schema) -> DataSourceReader:
        return TradeFeedReader(dict(self.options))


class TradeFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[InputPartition]:
        starts = json.loads(self.options.get("starts", "{}"))
        symbols = [x.strip() for x in self.options.get("symbols", "").split(",") if x.strip()]
        if "replay" in self.options and not symbols and not starts:
            files, root = _file_system(self.options["replay"])
            keys = sorted(i.base_name.removeprefix("partition=") for i in files.get_file_info(pafs.FileSelector(root)) if "partition=" in i.base_name)
            return [InputPartition((*key.rsplit("_", 1), None)) for key in keys]
        own = {symbol: self.options.get("start") for symbol in symbols} | starts
        return [InputPartition((symbol, lo, hi)) for symbol, start in own.items() for lo, hi in utc_days(start, self.options.get("end"))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        symbol, lo, hi = partition.value
        if "replay" in self.options:
            fetches = replay_fetches(self.options["replay"], f"{symbol}_{lo[:10]}", "trades")
        else:
            fetches = [http_fetch(f"{self.options['url'].rstrip('/')}/{symbol}/trades", _headers(self.options))]
        pause = float(self.options.get("pause_seconds", 0))
        params = {"start": lo, "limit": int(self.options.get("limit", 10000))} | ({"end": hi} if hi else {})
        for fetch in fetches:
            for trade in page_through(paced_fetch(fetch, pause) if pause else fetch, params, "trades"):
                yield (symbol, *[trade.get(f) for f in TRADE_FIELDS])


class MatchFeedDataSource(DataSource):
    """Options: ``competitions`` (comma separated ids), ``pause_seconds`` (after each call),
    ``max_partitions`` (cap on concurrent callers, since the service's quota is shared:
    competitions are then grouped into that many partitions, each calling in turn),
    and either ``url`` with ``headers`` or ``replay``.  Rows are the raw JSON text of
    each match, to be parsed with ``from_json`` and the match schema."""

    @classmethod
    def name(cls) -> str:
        return "match_feed"

    def schema(self) -> str:
        return "competition_id bigint, match string"

    def reader(self, schema) -> DataSourceReader:
        return MatchFeedReader(dict(self.options))


class MatchFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[InputPartition]:
        ids = [int(c) for c in self.options["competitions"].split(",") if c.strip()]
        cap = int(self.options.get("max_partitions", 0)) or len(ids)
        groups = [ids[i::cap] for i in range(min(cap, len(ids)))]
        return [InputPartition(tuple(group)) for group in groups]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        pause = float(self.options.get("pause_seconds", 0))
        for competition in partition.value:
            if "replay" in self.options:
                (fetch,) = replay_fetches(self.options["replay"], str(competition), "matches")
            else:
                fetch = http_fetch(
                    f"{self.options['url'].rstrip('/')}/competitions/{competition}/matches", _headers(self.options)
                )
            for match in page_through(fetch, {}, "matches"):
                yield (competition, json.dumps(match))
            time.sleep(pause)


_SHIPPED: set[int] = set()


def ship_package(spark) -> None:
    """Send this package to the executors' Python workers (once per session) with ``addPyFile``."""
    if id(spark.sparkContext) in _SHIPPED:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="feedmart-py-"), "feedmart.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    out.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(id(spark.sparkContext))


def register_feeds(spark) -> None:
    """Make ``spark.read.format("trade_feed")`` and ``format("match_feed")`` available."""
    ship_package(spark)
    spark.dataSource.register(TradeFeedDataSource)
    spark.dataSource.register(MatchFeedDataSource)
