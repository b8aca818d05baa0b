"""Groups of documents with the same text, found by comparing whole texts in radix tries.

White space does not count. Each task first collapses the copies among its own documents, so a
text that very many documents share travels once for each task, not once for each document. The
texts are then dealt by length and a hash of their content, so equal ones meet, and each partition
inserts them, byte by byte, into a compressed trie. A text's last node holds the document that stays.

A trie that grows too large gives up its heaviest subtree: the texts in it are written out,
and those that would fall into it later pass by. A further round over more partitions takes them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.staging import stored

#: Bytes of text that a trie holds at most, beside the longest text.
HELD_BYTES = 1 << 27
#: Bytes of text within which a task collapses copies before anything travels.
NEAR_BYTES = 1 << 23
SPACES = b" \t\n\v\f\r"


class Trie:
    """Compressed radix trie of byte strings. Each distinct string has a number.

    A node is a list: its label, its children by first byte (None if given up) and its string's number or -1.
    """

    def __init__(self):
        self.root: list = [b"", {}, -1]
        self.size = 0

    def add(self, text: bytes) -> int:
        """The number of ``text``, a new one if it wasn't there; -1 if it falls into a subtree that was given up."""
        node, at = self.root, 0
        while True:
            if node[1] is None:
                return -1
            if at == len(text):
                if node[2] < 0:
                    node[2] = self._number()
                return node[2]
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, self._number()]
                return child[2]
            if not text.startswith(child[0], at):
                same = _common(child[0], text[at:at + len(child[0])])
                lower = [child[0][same:], child[1], child[2]]
                child[:] = [child[0][:same], {lower[0][0]: lower}, -1]
            node, at = child, at + len(child[0])

    def _number(self) -> int:
        self.size += 1
        return self.size - 1

    def give_up(self) -> list[tuple[int, bytes]]:
        """Remove the heaviest subtree below the first fork; returns its strings and their numbers."""
        node, start = self.root, b""
        while node[2] < 0 and len(node[1]) == 1:
            (child,) = node[1].values()
            if child[1] is None:
                return []
            node, start = child, start + child[0]
        below = [(child, self._strings(child, start)) for child in node[1].values() if child[1] is not None]
        if not below:
            return []
        child, strings = max(below, key=lambda found: sum(len(text) for _, text in found[1]))
        child[:] = [child[0][:1], None, -1]
        return strings

    @staticmethod
    def _strings(node: list, start: bytes) -> list[tuple[int, bytes]]:
        found, open_nodes = [], [(node, start)]
        while open_nodes:
            node, start = open_nodes.pop()
            if node[1] is not None:
                start += node[0]
                if node[2] >= 0:
                    found.append((node[2], start))
                open_nodes.extend((child, start) for child in node[1].values())
        return found


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start of two strings that have the same first byte."""
    low, high = 1, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _rank(chars: int, key, row: int) -> tuple:
    """Sorts the document that stays first: the longest original, then the smallest key (null last), then the first row."""
    return -chars, key is None, 0 if key is None else key, row


def _collapsed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Numbers the rows; of near copies only the first carries the text and the document that stays."""
    row = TaskContext.get().partitionId() << 33
    held, trie, rows, groups = 0, Trie(), [], []

    def written() -> pa.RecordBatch:
        # A group: its first row's place, text, ranks of the document that stays, size.
        for first, text, best, n in groups:
            rows[first][4:] = [text, -best[0], None if best[1] else best[2], best[3], n]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for key, text, chars in zip(batch.column(0), texts, batch.column(2)):
            key, text = key.as_py(), (text.as_py() or b"").translate(None, SPACES)
            rank, number = _rank(chars.as_py() or 0, key, row), trie.add(text)
            if number == len(groups):
                groups.append([len(rows), text, rank, 0])
                held += len(text)
            group = groups[number]
            group[2], group[3] = min(group[2], rank), group[3] + 1
            rows.append([key, row, (row - len(rows)) + group[0], None, None, None, None, None, None])
            # Copies share the digest of their first row.
            rows[-1][3] = sha256(text).digest() if group[3] == 1 else rows[group[0]][3]
            row += 1
            if held >= NEAR_BYTES or len(rows) >= 1 << 15:
                yield written()
                held, trie, rows, groups = 0, Trie(), [], []
    if rows:
        yield written()


def _merged(batches: Iterator[pa.RecordBatch], schema: pa.Schema, held_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row for each text of the partition; a row that still has its text is left to a further round."""
    trie, found, held = Trie(), {}, 0

    def written(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def result(number: int, text: bytes | None) -> tuple:
        best, n, groups = found.pop(number)
        return text, -best[0], None if best[1] else best[2], best[3], n, groups

    for batch in batches:
        passed_by = []
        for text, chars, key, row, n, groups in zip(*(column.to_pylist() for column in batch.columns)):
            number = trie.add(text)
            if number < 0:
                passed_by.append((text, chars, key, row, n, groups))
                continue
            if number not in found:
                found[number] = [_rank(chars, key, row), 0, []]
                held += len(text)
            own = found[number]
            own[0], own[1] = min(own[0], _rank(chars, key, row)), own[1] + n
            own[2].extend(groups)
            while held > held_bytes and (strings := trie.give_up()):
                held -= sum(len(text) for _, text in strings)
                passed_by.extend(result(number, text) for number, text in strings)
        if passed_by:
            yield written(passed_by)
    numbers = list(found)
    for at in range(0, len(numbers), 1 << 13):
        yield written([result(number, None) for number in numbers[at:at + (1 << 13)]])


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", held_bytes: int = HELD_BYTES) -> DataFrame:
    """The group of every document: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are once ASCII white space is deleted; null reads as empty. The document
    with the most characters in its original text stays, then the one with the smallest ``key``. Exactly one row
    of a group has ``kept``, also where rows repeat or keys are null; a null key ranks last.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.length(text).alias("chars"))
    best = {"chars": F.lit(0), "best_key": F.col("key"), "best_row": F.lit(0).cast("long"), "n": F.lit(0).cast("long")}
    null = lambda kind: F.lit(None).cast(kind)
    schema = rows.select("key", null("long").alias("row"), null("long").alias("first"), null("binary").alias("sha"), null("binary").alias("text"),
                         *(null(rows.select(c).schema[0].dataType).alias(n) for n, c in best.items())).schema
    arrow = lambda kinds: pa.schema([(f.name, _arrow_type(f.dataType)) for f in kinds])
    near = arrow(schema)
    numbered = stored(rows.mapInArrow(lambda batches: _collapsed(batches, near), schema), "numbered-documents")

    texts = numbered.where("text is not null").select("text", *best, F.array("first").alias("firsts"))
    shape, parts, owners = arrow(texts.schema), None, None
    while True:
        dealt = [F.octet_length("text"), F.xxhash64("text")]
        spread = texts.repartition(*dealt) if parts is None else texts.repartition(parts, *dealt)
        merged = stored(spread.mapInArrow(lambda batches: _merged(batches, shape, held_bytes), texts.schema), "merged-texts")
        done = merged.where("text is null").select(F.explode("firsts").alias("first"), "best_key", "best_row", "n")
        owners = done if owners is None else owners.union(done)
        texts = merged.where("text is not null")
        if texts.isEmpty():
            break
        parts = 4 * (parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return numbered.select("key", "row", "first", "sha").join(owners, "first").select(
        F.col("key").alias(key), F.col("best_key").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best_row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
