"""Reads a growing folder of saved HTML files as a stream of pages.

Spark's own file source skips empty files, so this is a data source of its own. It notes the
names of new files in numbered lists, and the number of the last list is the stream's offset.
A stream that is started again reads the lists from its offset on, so no page is repeated or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from chainlens.session import fresh_dir
from chainlens.streaming.common import read_or_empty, run_available, write_batch_partition

SAVED_PAGES = "page_id long, html string"
SOURCE = "saved_pages"
#: Bytes of pages that one task reads.
TASK_BYTES = 32 << 20


def _source() -> type[DataSource]:
    # Defined inside a function, the classes travel to Python workers whole, without this package.
    task_bytes, schema, source = TASK_BYTES, SAVED_PAGES, SOURCE

    class Files(InputPartition):
        def __init__(self, names: list[str]):
            self.names = names

    class Reader(DataSourceStreamReader):
        def __init__(self, folder: str, lists: str):
            self.folder, self.lists = folder, lists
            self.seen, self.last = None, 0

        def _files(self, folder: str, ending: str) -> dict[str, int]:
            from pyarrow import fs

            store, path = fs.FileSystem.from_uri(folder)
            found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
            return {f.base_name: f.size for f in found if f.is_file and f.base_name.endswith(ending)}

        def _names(self, number: int) -> list[tuple[str, int]]:
            import json

            from pyarrow import fs

            store, path = fs.FileSystem.from_uri(self.lists)
            with store.open_input_stream(f"{path}/{number}.json", compression=None) as file:
                return json.loads(file.read())

        def _note(self, number: int, files: list[tuple[str, int]]) -> None:
            import json

            from pyarrow import fs

            store, path = fs.FileSystem.from_uri(self.lists)
            store.create_dir(path, recursive=True)
            with store.open_output_stream(f"{path}/{number}.part", compression=None) as file:
                file.write(json.dumps(files).encode())
            store.move(f"{path}/{number}.part", f"{path}/{number}.json")  # a list is there whole or not at all

        def initialOffset(self) -> dict:
            return {"list": 0}

        def latestOffset(self) -> dict:
            if self.seen is None:
                self.last = max((int(name[:-5]) for name in self._files(self.lists, ".json")), default=0)
                self.seen = {name for k in range(self.last) for name, _ in self._names(k + 1)}
            pages = self._files(self.folder, ".html")
            new = sorted((n, size) for n, size in pages.items() if n not in self.seen and n[:-5].isdecimal())
            if new:
                self._note(self.last + 1, new)
                self.last += 1
                self.seen.update(name for name, _ in new)
            return {"list": self.last}

        def partitions(self, start: dict, end: dict) -> list[Files]:
            parts, held = [], task_bytes
            for number in range(start["list"], end["list"]):
                for name, size in self._names(number + 1):
                    if held >= task_bytes:
                        parts.append(Files([]))
                        held = 0
                    parts[-1].names.append(name)
                    held += size + 4096  # opening a file costs something, too
            return parts

        def read(self, partition: Files):
            from pyarrow import fs

            store, path = fs.FileSystem.from_uri(self.folder)
            for name in partition.names:
                with store.open_input_stream(f"{path}/{name}", compression=None) as file:
                    yield int(name[:-5]), file.read().decode("utf-8", "replace")

    class SavedPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return source

        def schema(self) -> str:
            return schema

        def streamReader(self, schema) -> Reader:
            return Reader(self.options["path"], self.options["lists"])

    return SavedPages


def stream_of_saved_pages(spark: SparkSession, folder: str, lists: str) -> DataFrame:
    """Every file ``<page_id>.html`` of ``folder`` as a row (page_id, html), whenever it is added.

    Both folders are URIs; ``lists`` belongs to the stream like its checkpoint. Tasks read about
    ``TASK_BYTES`` each and keep a file's whole text, decoded as UTF-8. Files must appear complete,
    by a rename into the folder.
    """
    spark.dataSource.register(_source())
    return spark.readStream.format(SOURCE).option("lists", lists).load(folder)


def collect_saved_pages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Takes over all new files of ``folder`` into a table below ``work``, and returns that table.

    Started again with the same ``work``, it goes on where it stopped.
    """
    work = work or fresh_dir(spark, "saved-pages")
    uri = lambda path: path if "://" in path else "file://" + path.removeprefix("file:")
    stream = stream_of_saved_pages(spark, uri(folder), uri(f"{work}/lists"))
    sink = lambda batch, batch_id: write_batch_partition(batch, batch_id, f"{work}/pages")
    run_available(stream.writeStream.foreachBatch(sink), f"{work}/ckpt")
    return read_or_empty(spark, f"{work}/pages", SAVED_PAGES)
