"""Helpers for Arrow-batched Python steps: bounded chunks of texts and tables cached per worker."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

# Characters held as Python objects at once; one longer text forms a chunk of its own.
CHUNK_CHARS = 2_000_000


def importable(df: DataFrame) -> DataFrame:
    """The same table, after naming this package's folder to the Python workers.

    It serves sessions on one machine, whatever folder they started in. On a cluster, install the
    package on the executors or pass it with --py-files.
    """
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return df


def some_rows(df: DataFrame, about: int, seed: int = 42) -> DataFrame:
    """About `about` rows drawn at random, or all if there are fewer: to fit a model, never to judge rows."""
    rows = df.count()
    return df if rows <= about else df.sample(about / rows, seed)


def chunks(texts: Iterable[str | None], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Cut texts into runs of about `limit` characters; null becomes the empty text."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def map_texts(
    docs: DataFrame, key: str, text: str, columns: dict[str, tuple[str, pa.DataType]],
    work: Callable[[list[str]], list],
) -> DataFrame:
    """One row per document: its key, and the columns that `work` makes from each chunk of texts.

    `columns` gives each new column's Spark and Arrow type. `work` returns one list or Arrow array
    for each of them. Only the key and the text reach Python, so other columns never clash.
    """
    key_type = docs.select(key).schema[0].dataType.simpleString()
    types = [kind for _, kind in columns.values()]
    names = [key, *columns]

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.set_threshold(200_000, 50, 1_000)  # caches hold many small objects, none in cycles
        for part in parts:
            at = 0
            for texts in chunks(part.column(1).to_pylist()):
                made = work(texts)
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, types)]
                yield pa.RecordBatch.from_arrays([part.column(0).slice(at, len(texts)), *arrays], names=names)
                at += len(texts)

    schema = ", ".join([f"`{key}` {key_type}", *(f"`{name}` {kind}" for name, (kind, _) in columns.items())])
    return importable(docs.select(key, text)).mapInArrow(run, schema)


def replace_texts(docs: DataFrame, text: str, work: Callable[[list[str]], list[str]]) -> DataFrame:
    """The same rows and columns with new texts from `work`; null texts stay null."""
    place = docs.columns.index(text)

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            old = part.column(place)
            new = [each for texts in chunks(old.to_pylist()) for each in work(texts)]
            column = pa.array([each if valid else None for each, valid in zip(new, old.is_valid().to_pylist())], old.type)
            yield pa.RecordBatch.from_arrays([*part.columns[:place], column, *part.columns[place + 1 :]], schema=part.schema)

    return importable(docs).mapInArrow(run, docs.schema)


class Recent:
    """A worker's bounded cache: what was not asked for during about `limit` / 2 new keys is dropped."""

    def __init__(self, limit: int):
        self.half, self.young, self.old = limit // 2, {}, {}

    def holding(self, wanted: Iterable[Iterable], make: Callable[[list], list]) -> dict:
        """A dictionary with every wanted key; `make` gets the list of unknown ones."""
        if len(self.young) > self.half:
            self.young, self.old = {}, self.young
        young, old = self.young, self.old
        new = set()
        for keys in wanted:
            new.update(keys)
        new.difference_update(young)
        missing = []
        for key in new:
            if key in old:
                young[key] = old[key]
            else:
                missing.append(key)
        young.update(zip(missing, make(missing)))
        return young


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from `folder` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
