"""Toxicity scores from a learned lexicon, matched with a tolerance for misspelling.

Labelled documents give the lexicon: words found mostly in toxic ones. Its trie
is walked together with the Levenshtein automata of its terms, so a word within
one edit of a term is found in one pass over its letters. Each match is judged
by the words around it: inside quotation marks, opened and closed within a few
words, someone is cited. A logistic model over the counts of plain, misspelled and quoted matches
gives the score.

Labels are taken from a bounded sample (``MAX_LABELLED`` rows, chosen by hash);
every document is scored over its whole text. Defined cases: a null text is
empty and gets the score of a text without matches; without labels of both
kinds every score is 0.5 or below; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import tables

MAX_LABELLED = 20_000
MIN_TOXIC_DOCUMENTS = 5
MIN_TOXIC_RATIO = 20.0  # share of toxic documents with the word against that of others
FUZZY_LETTERS = 5  # shorter terms must match exactly
CONTEXT_WORDS = 8
QUOTES = "\"“”„«»‘’"
OPENING, CLOSING = 1, 2
EDGE = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


class TermAutomaton:
    """A deterministic automaton over a trie of terms and one permitted edit.

    A state is the set of (trie node, edits so far) that the letters read allow;
    states are built when first met.
    """

    def __init__(self, terms: list[str], fuzzy: set[str]):
        self.next: list[dict[str, int]] = [{}]
        self.term: list[int] = [-1]
        self.may_bend: list[bool] = [False]
        for number, term in enumerate(terms):
            node, path = 0, [0]
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.term.append(-1)
                    self.may_bend.append(False)
                node = self.next[node][letter]
                path.append(node)
            self.term[node] = number
            if term in fuzzy:
                for n in path:
                    self.may_bend[n] = True
        self.fuzzy = [t in fuzzy for t in terms]
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[int, int] | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        # A term's letter may be missing from the word.
        nodes = nodes | {(child, 1) for node, edits in nodes if edits == 0
                         for child in self.next[node].values() if self.may_bend[child]}
        key = frozenset(nodes)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            ends = [(edits, self.term[node]) for node, edits in key
                    if self.term[node] >= 0 and (edits == 0 or self.fuzzy[self.term[node]])]
            self.accepts.append(min(ends, default=None))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.members[state]:
            if letter in self.next[node]:
                after.add((self.next[node][letter], edits))
            if edits == 0 and self.may_bend[node]:
                after.add((node, 1))  # an extra letter
                after.update((child, 1) for other, child in self.next[node].items() if other != letter and self.may_bend[child])
        self.moves[state][letter] = found = self._state(after) if after else -1
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """(edits, term number) of the closest term, or None."""
        state = self.start
        for letter in word:
            state = self.moves[state].get(letter, -2)
            if state == -2:
                state = self._retry(word)
                break
            if state == -1:
                return None
        return self.accepts[state] if state >= 0 else None

    def _retry(self, word: str) -> int:
        state = self.start
        for letter in word:
            known = self.moves[state].get(letter)
            state = self._move(state, letter) if known is None else known
            if state == -1:
                break
        return state


FEATURES = ("plain", "misspelled", "quoted")


def quotation_marks(chunks: pa.Array) -> np.ndarray:
    """Whether each chunk opens a quotation, closes one, or both; a mark that stands alone may do either."""
    has = lambda pattern: pc.match_substring_regex(chunks, pattern).to_numpy(zero_copy_only=False)
    return np.where(has(rf"^[^\p{{L}}\p{{N}}]*[{QUOTES}]"), OPENING, 0) | np.where(has(rf"[{QUOTES}][^\p{{L}}\p{{N}}]*$"), CLOSING, 0)


def inside_quotation(hits: np.ndarray, marks: np.ndarray, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the nearest mark up to each hit opens a quotation and the nearest from it on closes one, both in reach.

    ``marks`` has the kind of mark of every chunk and ``words`` whether it has letters; texts span ``begins`` to ``ends``.
    """
    at = np.arange(len(marks))
    # An opening mark stands before its word and a closing one after it.
    alone = (marks > 0) & ~words
    place = np.concatenate([2 * at[(marks & OPENING > 0) & words], 2 * at[(marks & CLOSING > 0) & words] + 1, 2 * at[alone]])
    kind = np.concatenate([np.full(n, k) for n, k in ((((marks & OPENING > 0) & words).sum(), OPENING), (((marks & CLOSING > 0) & words).sum(), CLOSING),
                                                      (alone.sum(), OPENING | CLOSING))])
    order = np.argsort(place, kind="stable")
    place, kind = np.concatenate([[-1], place[order], [2 * len(marks) + 1]]), np.concatenate([[0], kind[order], [0]])
    before = np.searchsorted(place, 2 * hits, "right") - 1
    after = before + 1
    reach = 2 * CONTEXT_WORDS + 1
    return ((kind[before] & OPENING > 0) & (kind[after] & CLOSING > 0) & (place[before] >= np.maximum(2 * hits - reach, 2 * begins))
            & (place[after] <= np.minimum(2 * hits + reach, 2 * ends - 1)))


def match_counts(texts: pa.Array, automaton: TermAutomaton) -> np.ndarray:
    """Per text the number of plain, misspelled and quoted matches."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    chunks = pc.utf8_split_whitespace(texts)
    numbered = chunks.flatten().dictionary_encode()
    distinct = numbered.dictionary
    cores = pc.replace_substring_regex(distinct, EDGE, "").to_numpy(zero_copy_only=False)
    found = [automaton.match(w) for w in cores]
    kind = np.array([0 if m is None else 1 + m[0] for m in found], "i8")
    which = numbered.indices.to_numpy()
    starts = chunks.offsets.to_numpy().astype("i8") - chunks.offsets[0].as_py()
    counts = np.zeros((len(texts), len(FEATURES)))
    hits = np.flatnonzero(kind[which]) if len(which) else np.zeros(0, "i8")
    if len(hits):
        text = np.searchsorted(starts, hits, "right") - 1
        quoted = inside_quotation(hits, quotation_marks(distinct)[which], (cores != "")[which], starts[text], starts[text + 1])
        np.add.at(counts, (text, np.where(quoted, 2, kind[which[hits]] - 1)), 1)
    return counts


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (intercept first) of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [penalty] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _inputs(counts: np.ndarray) -> np.ndarray:
    return np.log1p(counts)


def learn_terms(labelled: DataFrame, scratch: tables.Scratch) -> tuple[list[str], set[str]]:
    """The lexicon of ``labelled`` (text, toxic), and its terms that may be misspelled.

    A term may be misspelled unless words one edit away are usual in documents that aren't toxic.
    """
    words = scratch.keep(labelled.select("toxic", F.explode(F.array_distinct(F.transform(F.split(F.lower(F.coalesce(
        "text", F.lit(""))), r"(?U)\s+"), lambda c: F.regexp_replace(c, EDGE, "")))).alias("word")).where("word <> ''").groupBy("word").agg(
        F.sum(F.col("toxic").cast("long")).alias("toxic"), F.sum((1 - F.col("toxic")).cast("long")).alias("other")))
    n = labelled.agg(F.sum(F.col("toxic")), F.sum(1 - F.col("toxic"))).first()
    if not n[0] or not n[1]:
        return [], set()
    ratio = (F.col("toxic") / n[0]) / ((F.col("other") + 0.5) / n[1])
    # Each term is in several documents of a bounded sample, so terms are far fewer than the sample's words.
    terms = [r["word"] for r in words.where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (ratio >= MIN_TOXIC_RATIO)).orderBy(
        F.desc("toxic"), "word").collect()]
    fuzzy = {t for t in terms if len(t) >= FUZZY_LETTERS}
    automaton = TermAutomaton(terms, fuzzy)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["word"].map(automaton.match)
            some = batch[[m is not None and m[0] == 1 for m in found]]
            yield some.assign(term=[m[1] for m in found if m is not None and m[0] == 1])[["term", "toxic", "other"]]

    usual = words.mapInPandas(near, "term int, toxic bigint, other bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(ratio < MIN_TOXIC_RATIO).where("other > 0").collect()
    return terms, fuzzy - {terms[r["term"]] for r in usual}


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document; ``labels`` has (doc_id, toxic) of those to learn from."""
    scratch = tables.Scratch(docs.sparkSession, "toxicity")
    sample = scratch.keep(labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    # At most MAX_LABELLED rows of two numbers, so the sample is always small enough to send to every task.
    labelled = scratch.keep(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    terms, fuzzy = learn_terms(labelled, scratch)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms, fuzzy)
        for batch in batches:
            counts = match_counts(batch["text"], automaton)
            yield pa.RecordBatch.from_arrays([batch["toxic"], *(pa.array(c) for c in counts.T)], names=["toxic", *FEATURES])

    known = labelled.mapInArrow(counted, "toxic int, " + ", ".join(f"{f} double" for f in FEATURES)).groupBy(
        "toxic", *FEATURES).count().toPandas()
    if known["toxic"].nunique() == 2:
        known = known.loc[known.index.repeat(known["count"])]
        weights = fit_logistic(_inputs(known[list(FEATURES)].to_numpy()), known["toxic"].to_numpy("f8"))
    else:
        weights = np.zeros(len(FEATURES) + 1) - [0.0 if len(known) == 0 else 1.0, *[0.0] * len(FEATURES)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms, fuzzy)
        for batch in batches:
            value = weights[0] + _inputs(match_counts(batch["text"], automaton)) @ weights[1:]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-value)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id bigint, score double")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every landed document; a fifth of the ids, by checksum, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score_documents(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels").where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
