"""Search index sinks. Rows have a `doc_id` and the document's only text field, `data`."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from millrace.operators.records import flat_map_records, to_tuples
from millrace.sinks.rows import RowSink

_SCHEMA = "doc_id string, data string"
_PAGE_SIZE = 5_000


def _post(url: str, body: bytes, content_type: str) -> dict:
    with urlopen(
        Request(url, body, {"Content-Type": content_type}), timeout=120
    ) as response:
        return json.load(response)


class ElasticsearchIndex(RowSink):
    """An Elasticsearch index accessed over HTTP. Documents are upserted by ID, so task retries are idempotent."""

    def __init__(
        self,
        hosts: Sequence[str],
        index: str,
        readers: int = 8,
        post: Callable[[str, bytes, str], dict] = _post,
    ):
        self._hosts = list(hosts)
        self._index = index
        self._readers = max(readers, 2)
        self._post = post

    def write(self, batch: pa.RecordBatch) -> None:
        body = "".join(
            f"{json.dumps({'index': {'_id': doc_id}})}\n{json.dumps({'data': data})}\n"
            for doc_id, data in to_tuples(batch, ("doc_id", "data"))
        )
        response = self._send(
            f"{self._index}/_bulk?refresh=wait_for", body, "application/x-ndjson"
        )
        if response["errors"]:
            rejected = [
                item["index"] for item in response["items"] if "error" in item["index"]
            ]
            raise RuntimeError(
                f"{self._index} refused {len(rejected)} documents, first {rejected[0]}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        def scroll_slice(row: tuple) -> Iterator[tuple]:
            query = {
                "slice": {"id": row.id, "max": self._readers},
                "size": _PAGE_SIZE,
                "sort": ["_doc"],
            }
            page = self._send(f"{self._index}/_search?scroll=2m", json.dumps(query))
            while hits := page["hits"]["hits"]:
                yield from ((hit["_id"], hit["_source"]["data"]) for hit in hits)
                page = self._send(
                    "_search/scroll",
                    json.dumps({"scroll": "2m", "scroll_id": page["_scroll_id"]}),
                )

        return flat_map_records(
            spark.range(self._readers, numPartitions=self._readers),
            scroll_slice,
            _SCHEMA,
        )

    def _send(
        self, path: str, body: str, content_type: str = "application/json"
    ) -> dict:
        """POST to the first reachable host. The starting host is chosen round-robin by partition ID."""
        start_index = TaskContext.get().partitionId() % len(self._hosts)
        failures = []
        for host in self._hosts[start_index:] + self._hosts[:start_index]:
            try:
                return self._post(
                    f"{host.rstrip('/')}/{path}", body.encode(), content_type
                )
            except HTTPError:
                raise
            except OSError as error:
                failures.append(f"{host}: {error}")
        raise ConnectionError("; ".join(failures))


@dataclass(frozen=True)
class FolderIndex:
    """A file-backed substitute for a search index, with one JSON document per line."""

    path: str

    def append(self, df: DataFrame) -> None:
        df.write.json(self.path, mode="append")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.json(self.path, _SCHEMA, mode="FAILFAST")
