"""Language identification with error-correcting output codes.

Every learned language has a codeword. For each bit of the codewords a binary
classifier tells from a text's letter trigrams whether the bit is set: its weights
are the log-odds of a trigram in the languages that have the bit against those that
haven't. Decoding adds up, for each language, what the classifiers lose if its
codeword were the true one, so a sure classifier counts for more than an unsure
one, and takes the language with the least loss. A text whose second-best language
comes close is flagged as ambiguous.

Trigram counts come from all labelled rows. The model has at most 2^18 trigrams a
language, whatever the size of the corpus, so it fits in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.llm.shared import blocks_of

UNDETERMINED = "und"
#: A lead of less than this loss, in nats, leaves a text ambiguous.
CLEAR_LEAD = 1.0
#: With up to this many languages every way to divide them in two is a bit of the code.
ALL_DIVISIONS = 5
BLOCK_CHARACTERS = 500_000

#: Each byte's symbol: 0 for what is no letter, 1 to 26 for A to Z in either case, the
#: other 37 for bytes of letters beyond ASCII, whose case bit is dropped.
SYMBOLS = bytes(
    27 + (b | 0x20) % 37 if b > 127 else (b | 0x20) - 96 if chr(b).isalpha() else 0 for b in range(256)
)
GRAMS = 64**3


def _informative() -> np.ndarray:
    """Whether a trigram has a letter next to its middle; runs of other characters say nothing."""
    code = np.arange(GRAMS)
    first, middle, last = code >> 12, (code >> 6) & 63, code & 63
    return ((first > 0) | (middle > 0)) & ((middle > 0) | (last > 0))


INFORMATIVE = _informative()


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts in a row, and where each text's start. Every text has one at least."""
    raw = [f" {t or ''}  ".encode("utf-8", "surrogatepass") for t in texts]
    symbols = np.frombuffer(b"".join(raw).translate(SYMBOLS), np.uint8).astype(np.int32)
    codes = (symbols[:-2] << 12) | (symbols[1:-1] << 6) | symbols[2:]
    return codes, np.cumsum([0, *map(len, raw[:-1])])


@dataclass
class LanguageModel:
    languages: list[str]
    #: A row of +1 and -1 for each language.
    codewords: np.ndarray
    #: For each trigram its weight in every bit's classifier.
    weights: np.ndarray

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """What each bit's classifier says of each text: log-odds that the bit is set."""
        codes, starts = _trigrams(texts)
        return np.add.reduceat(self.weights[codes], starts, axis=0, dtype=np.float64)

    def losses(self, texts: list[str | None]) -> np.ndarray:
        """For each text and language the loss of all classifiers against the language's codeword."""
        return np.logaddexp(0, -self.margins(texts)[:, None, :] * self.codewords[None]).sum(axis=2)


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``n`` languages, any two of them far apart."""
    if n <= ALL_DIVISIONS:
        divisions = np.arange(1, 2 ** max(n - 1, 0))
        return np.where((divisions >> np.arange(n)[:, None]) & 1, 1, -1)
    bits = 6 * int(np.ceil(np.log2(n)))
    drawn = np.random.default_rng(0)
    best, widest = None, -1
    for _ in range(200):
        code = np.where(drawn.random((n, bits)) < 0.5, 1, -1)
        nearest = ((bits - code @ code.T) // 2 + bits * np.eye(n, dtype=int)).min()
        if nearest > widest and (np.abs(code.sum(axis=0)) < n).all():
            best, widest = code, nearest
    return best


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows that have a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for name in set(langs):
                own = [texts[i] for i in np.flatnonzero(langs == name)]
                total = totals.setdefault(name, np.zeros(GRAMS, np.int64))
                for a, b in blocks_of(own, BLOCK_CHARACTERS):
                    total += np.bincount(_trigrams(own[a:b])[0], minlength=GRAMS)
        for name, total in totals.items():
            seen = np.flatnonzero(total * INFORMATIVE)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                names=["lang", "gram", "n"],
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    shares = np.full((len(languages), GRAMS), 0.5)
    np.add.at(shares, (np.searchsorted(languages, table["lang"]), table["gram"].to_numpy(int)), table["n"].to_numpy(float))
    shares /= shares.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((GRAMS, code.shape[1]), np.float32)
    for bit, has in enumerate((code > 0).T):
        weights[:, bit] = np.log(shares[has].mean(axis=0) / shares[~has].mean(axis=0)) * INFORMATIVE
    return LanguageModel(languages, code, weights)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with (lang_pred, score, ambiguous) of every whole text.

    ``score`` is the chosen language's part of the likelihood of all. A text that is
    null or has no letter is ``und`` with score 0, and so is every text if the model
    has no language. Columns of ``docs`` with these names are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = batch.column(at).to_pylist()
            for a, b in blocks_of(texts, BLOCK_CHARACTERS):
                lettered = np.array([any(map(str.isalpha, t or "")) for t in texts[a:b]]) & bool(known.languages)
                names, score, lead = np.full(b - a, UNDETERMINED, object), np.zeros(b - a), np.full(b - a, np.inf)
                if lettered.any():
                    loss = known.losses([t for t, has in zip(texts[a:b], lettered) if has])
                    best = loss.argmin(axis=1)
                    behind = loss - loss.min(axis=1, keepdims=True)
                    names[lettered] = np.array(known.languages, object)[best]
                    score[lettered] = 1 / np.exp(-behind).sum(axis=1)
                    if len(known.languages) > 1:
                        lead[lettered] = np.sort(behind, axis=1)[:, 1]
                kept = [c[a:b] for i, c in enumerate(batch.columns) if batch.schema.names[i] not in own]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(names, pa.string()), pa.array(score), pa.array(lead < CLEAR_LEAD)],
                    names=[*(n for n in batch.schema.names if n not in own), *own],
                )

    own = ["lang_pred", "score", "ambiguous"]
    schema = docs.drop(*own).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return docs.mapInArrow(predict, schema)
