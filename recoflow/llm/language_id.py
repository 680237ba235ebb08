"""Language identification by cross-parsing.

For each language, the suffix automaton of its labelled text recognises every substring of that
text. A document is cut greedily into the longest phrases an automaton knows. Text in the same
language falls into few long phrases, other text into many short ones; phrase counts are
normalised by text length and the size of the labelled text, and the smallest wins.

The automata are dense transition tables for the most frequent characters and a sorted list of
transitions for all others, of which some scripts have thousands. All segments of a batch advance
through them one character at a time side by side, so the work is done by numpy and whole texts
are read.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window, functions as F

from recoflow.llm.text import columns_except, unused_name
from recoflow.operators.ranking import top_k_per_group
from recoflow.sources.scratch import materialise

UNDETERMINED = "und"
LEARNED_CHARACTERS = 160_000   # labelled text over all languages together
LEAST_LEARNED = 4_000          # for each language; 1,000 characters take about 0.8 MB
LONGEST_EXAMPLE = 8_000        # more of one labelled document would crowd out the variety of the rest
ALPHABET = 96                  # codes with a column in the dense tables
SEGMENT = 512
LAID_OUT_CHARACTERS = 2_000_000  # of the texts that are parsed together
PHRASE_END = np.int32(-2 ** 31)
STATE = np.int32(2 ** 31 - 1)
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def letters_only(text: str | None) -> str:
    """Lower-cased letters, every run of anything else a single blank."""
    return NOT_LETTERS.sub(" ", (text or "").lower())


def labelled_examples(labelled: DataFrame, lang_col: str, text_col: str, id_col: str,
                      characters: int = LEARNED_CHARACTERS, longest: int = LONGEST_EXAMPLE) -> dict[str, str]:
    """A bounded sample of labelled text for every language that has any.

    The languages share ``characters``, but each gets LEAST_LEARNED at least. Whole documents of up to
    ``longest`` characters are taken in the order of a hash of their id until a language has its share.
    If they do not fill it, longer documents follow in pieces of that length, the first piece of each
    before any second one. The table is read twice, however many languages there are: for lengths, and
    for the texts chosen. Only those reach the driver.
    """
    most = max(1, characters // 250)
    rows = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (F.length(text_col) > 0))
            .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("h")))
    size = F.length("text")
    last_piece = F.least(F.floor((size - 1) / longest), F.lit(most - 1)).cast("int")
    pieces = (rows.select("lang", "h", size.alias("size"), (size > longest).alias("cut"),
                          F.explode(F.sequence(F.lit(0), last_piece)).alias("piece"))
              .withColumn("size", F.least(F.col("size") - F.col("piece") * longest, F.lit(longest))))
    order = ["cut", "piece", "h"]
    first = materialise(top_k_per_group(pieces, ["lang"], [*order, "size"], most, "place"), "language-examples")
    share = max(LEAST_LEARNED, characters // max(1, first.select("lang").distinct().count()))
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("place")) - F.col("size")
    # Some more than the share, because only letters count.
    chosen = first.withColumn("before", before).where(F.col("before") < 2 * share).drop("size", "before")
    texts = (rows.join(chosen, ["lang", "h"]).where((F.length("text") > longest) == F.col("cut"))
             .withColumn("text", F.substring("text", F.col("piece") * longest + 1, F.lit(longest)))
             .orderBy("lang", "place", "text"))
    examples: dict[str, str] = {}
    for row in texts.toLocalIterator():
        if len(examples.setdefault(row.lang, "")) < share:
            examples[row.lang] += letters_only(row.text) + " "
    return examples


def suffix_automaton(codes: list[int], alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """Transitions of the automaton of all substrings of ``codes``.

    Codes below ``alphabet`` have a dense table (state, code), in which a missing transition restarts
    from the root and carries the PHRASE_END mark. The transitions of the others are rows of state,
    code and target, by state and code. Code 0 stands for padding, which changes nothing.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        state = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and code not in edges[at]:
            edges[at][code] = state
            at = link[at]
        if at != -1:
            target = edges[at][code]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                clone = len(edges)
                edges.append(dict(edges[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at != -1 and edges[at].get(code) == target:
                    edges[at][code] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    root = np.zeros(alphabet, dtype=np.int32)
    for code, state in edges[0].items():
        if code < alphabet:
            root[code] = state
    table = np.tile(root | PHRASE_END, (len(edges), 1))
    others = []
    for state, out in enumerate(edges):
        others += [(state, code, out.pop(code)) for code in sorted(out) if code >= alphabet]
        table[state, list(out)] = list(out.values())
        table[state, 0] = state
    return table, np.array(others, dtype=np.int64).reshape(-1, 3)


class CrossParser:
    """The automata of all languages, stacked into one table."""

    def __init__(self, examples: dict[str, str]):
        self.languages = sorted(examples)
        characters = Counter("".join(examples.values())).most_common()
        # Code 0 is padding, 1 a character never seen in labelled text.
        self.codes = np.ones(0x110000, dtype=np.min_scalar_type(max(ALPHABET, len(characters) + 2)))
        for number, (character, _) in enumerate(characters, start=2):
            self.codes[ord(character)] = number
        tables, others, self.roots = [], [], []
        for lang in self.languages:
            table, other = suffix_automaton(self.encode(examples[lang]).tolist(), ALPHABET)
            table[:, 1] = PHRASE_END
            start = sum(map(len, tables))
            self.roots.append(start)
            tables.append(np.where(table < 0, ((table & STATE) + start) | PHRASE_END, table + start))
            others.append(other + [start, 0, start])
        self.table = np.concatenate(tables).astype(np.int32).ravel()
        state, code, target = np.concatenate(others).T
        # The last key is larger than any that is looked up.
        self.other_keys = np.append(state << 32 | code, np.iinfo(np.int64).max)
        self.other_targets = np.append(target, 0).astype(np.int32)
        self.weights = np.log2([max(2, len(examples[lang])) for lang in self.languages])

    def encode(self, text: str) -> np.ndarray:
        return self.codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]

    def other_transitions(self, state: np.ndarray | int, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether there is a transition for each code without a dense column, and its target."""
        keys = np.asarray(state, dtype=np.int64) << 32 | code.astype(np.int64)
        places = np.searchsorted(self.other_keys, keys)
        return self.other_keys[places] == keys, self.other_targets[places]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrase count of every text (rows) for every language (columns)."""
        coded = [self.encode(text) for text in texts]
        segments = np.array([-(-max(1, len(c)) // SEGMENT) for c in coded])
        grid = np.zeros((segments.sum(), SEGMENT), dtype=self.codes.dtype)
        starts = np.concatenate([[0], np.cumsum(segments)[:-1]])
        flat = grid.ravel()
        for start, c in zip(starts, coded):
            flat[start * SEGMENT:start * SEGMENT + len(c)] = c
        columns = np.ascontiguousarray(grid.T)
        others = [np.flatnonzero(column >= ALPHABET) for column in columns]
        other_codes = [column[rows] for column, rows in zip(columns, others)]
        columns[columns >= ALPHABET] = 1
        counts = np.empty((len(texts), len(self.languages)))
        for k, root in enumerate(self.roots):
            state = np.full(len(grid), root, dtype=np.int32)
            phrases = np.ones(len(grid), dtype=np.int32)
            for column, rows, codes in zip(columns, others, other_codes):
                before = state
                state = self.table[state.astype(np.int64) * ALPHABET + column]
                if len(rows):
                    known, target = self.other_transitions(before[rows], codes)
                    begins, first = self.other_transitions(root, codes)
                    state[rows] = np.where(known, target, np.where(begins, first, root) | PHRASE_END)
                phrases += state < 0
                state &= STATE
            counts[:, k] = np.add.reduceat(phrases, starts)
        return counts * self.weights / np.maximum(1, [len(c) for c in coded])[:, None]


_parsers: dict[str, CrossParser] = {}


def identify_languages(docs: DataFrame, examples: dict[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1: the lead over the second-best language).

    A NULL text, or one without a letter, gives ``und`` and score 0, as does an empty set of
    examples. Any columns of ``docs`` stay, except ones named like the two new columns.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(examples), uuid.uuid4().hex

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if key not in _parsers and shared.value:
            _parsers.clear()
            _parsers[key] = CrossParser(shared.value)  # built once per Python worker
        parser = _parsers.get(key)
        for texts in batches:
            found = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
            known = [i for i, t in enumerate(texts) if t and parser and LETTER.search(t)]
            laid_out = np.cumsum([len(texts.iloc[i]) + SEGMENT for i in known]) // LAID_OUT_CHARACTERS
            for part in np.split(known, np.flatnonzero(np.diff(laid_out)) + 1) if known else []:
                counts = parser.phrases([letters_only(texts.iloc[i]) for i in part])
                ranked = np.sort(counts, axis=1)
                lead = 1 - ranked[:, 0] / ranked[:, 1] if counts.shape[1] > 1 else np.ones(len(part))
                found.iloc[part, 0] = np.array(parser.languages, dtype=object)[counts.argmin(axis=1)]
                found.iloc[part, 1] = lead
            yield found

    language = unused_name(docs, "_language")
    return (docs.withColumn(language, identify(F.col(text_col).cast("string")))
            .select(*columns_except(docs, "lang_pred", "score"), f"{language}.*"))
