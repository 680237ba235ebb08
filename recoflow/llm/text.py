"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recoflow.sources.tables import read_table, table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_BYTES = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are. Pure ASCII takes the quick way."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def utf8(text: str | None) -> bytes:
    """The text's bytes; NULL counts as empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def word_numbers(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word as the number of its first appearance, and the distinct words in that order."""
    seen: dict[bytes, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))
    return numbers, list(seen)


def repeated_word_count(numbers: np.ndarray) -> int:
    """Words lying in a three-word window that occurs at least twice in the text."""
    if len(numbers) < 4:
        return 0
    base = int(numbers.max()) + 1
    pairs = numbers[:-1] * base + numbers[1:]
    if base > 2_000_000:  # keeps the window code below within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * base + numbers[2:]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = count[place] > 1
    covered = np.zeros(len(numbers), dtype=bool)
    for shift in range(3):
        covered[shift:len(repeated) + shift] |= repeated
    return int(covered.sum())


def repeated_line_count(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text, so NULL or repeated ids do no harm; only equal rows share one."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def columns_except(docs: DataFrame, *names: str) -> list[Column]:
    """All columns of ``docs`` but those named; dots and blanks in a name are no problem."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c.lower() not in names]
