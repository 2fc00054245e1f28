"""Language identification with error-correcting output codes.

Every language has a codeword of several bits.  For each bit, one binary
classifier over byte trigrams tells the languages whose codeword has the bit
from the others.  A text gets the language whose codeword loses least against
the classifiers' margins, so a few wrong bits do no harm; a text whose two
nearest codewords lose almost the same is ambiguous.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetlake.llm.texts import ALPHANUMERIC, LOWER, annotate, byte_set, share, slices, text_bytes

# Different texts of each language that training reads at most, those with the
# smallest hashes.  Languages with fewer texts are read whole.
TRAINING_DOCS = 5_000
FEATURE_BITS = 15
# Below this score the two nearest languages are equally likely for all one can tell.
AMBIGUOUS_SCORE = 0.6
UNDETERMINED = "und"

_LETTER = ALPHANUMERIC & ~byte_set((0x30, 0x39))
_SHOWN = np.where(_LETTER, LOWER, 0x20).astype(np.uint32)


class LanguageModel:
    """One weight for each trigram and classifier, and a codeword for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        self.code = codewords(len(languages))
        share = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
        one, zero = (self.code > 0).T @ share, (self.code < 0).T @ share
        ones, zeros = (self.code > 0).sum(0)[:, None], (self.code < 0).sum(0)[:, None]
        self.weights = np.log((one / ones) / (zero / zeros))

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword of each row of margins, and the likelihood (0 to 1) that it is right."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(axis=2)
        nearest = loss.argmin(axis=1)
        return nearest, 1 / np.exp(loss.min(axis=1, keepdims=True) - loss).sum(axis=1)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to five languages get every way of telling them apart; more get random
    even splits, about ten for each doubling of their number.
    """
    if languages <= 5:
        splits = np.arange(1, max(2 ** (languages - 1), 1))
        return np.where(splits[None] >> np.arange(languages)[:, None] & 1, 1, -1)
    draw = np.random.Generator(np.random.PCG64(languages))
    half = np.arange(languages) % 2 * 2 - 1
    return np.stack([draw.permutation(half) for _ in range(10 * languages.bit_length())], axis=1)


def trigrams(data: np.ndarray) -> np.ndarray:
    """The feature number of the three letters that start at each byte but the last two."""
    shown = _SHOWN[data]
    key = shown[:-2] + shown[1:-1] * np.uint32(1 << 8) + shown[2:] * np.uint32(1 << 16)
    return (key * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)


def train_languages(labelled: DataFrame, column: str = "text", label: str = "lang", training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Fit a model on at most ``training_docs`` different texts of each label; null texts and labels are left out.

    Copies of a text count once, so every label is learnt however often its texts repeat.
    """
    rows = labelled.select(F.col(column).alias("text"), F.col(label).cast("string").alias("lang")).dropna()
    key = F.xxhash64("text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    first = rows.select("lang", key.alias("key")).distinct().withColumn("place", place).where(F.col("place") <= training_docs)
    bounds = first.groupBy("lang").agg(F.max("key")).collect()
    if not bounds:
        return LanguageModel([], np.zeros((0, 1 << FEATURE_BITS)))
    bound = F.create_map(*(F.lit(x) for pair in bounds for x in pair))
    chosen = rows.where(key <= bound[F.col("lang")]).distinct()

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                for lang, a, b in zip(part.column("lang").to_pylist(), offsets, offsets[1:]):
                    if b - a > 2:
                        found = np.bincount(trigrams(data[a:b]), minlength=1 << FEATURE_BITS)
                        sums[lang] = sums.get(lang, 0) + found / (b - a)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(sums, pa.string()), "sums": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64())),
        })

    # The sample is bounded, so a few tasks hold it whatever the size of the table.
    parts = chosen.repartition(16).mapInArrow(count, "lang string, sums array<double>").collect()
    languages = sorted({lang for lang, _ in parts})
    counts = np.zeros((len(languages), 1 << FEATURE_BITS))
    for lang, sums in parts:
        counts[languages.index(lang)] += sums
    return LanguageModel(languages, counts * 1000)


def identify_languages(docs: DataFrame, model: LanguageModel, column: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``.

    A null text, a text without letters, and any text under a model without
    languages get ``und`` with score 0, not ambiguous.
    """
    shared = share(docs.sparkSession, model)

    def make():
        model = shared()

        def run(texts: pa.Array):
            data, offsets = text_bytes(texts)
            size = np.diff(offsets)
            sums = np.zeros((len(texts), model.code.shape[1]))
            if len(data) > 2 and model.code.size:
                feature = trigrams(data)
                # A text's trigrams end before its last two bytes.
                bounds = np.stack((offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1]))).T[size > 2].ravel()
                for bit in range(sums.shape[1]):
                    weight = np.append(model.weights[bit].take(feature), 0.0)
                    sums[size > 2, bit] = np.add.reduceat(weight, bounds)[::2]
            letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
            known = (letters[offsets[1:]] > letters[offsets[:-1]]) & bool(model.languages)
            plain = np.concatenate(([0], np.cumsum(_LETTER[data] & (data < 0x80))))
            for i in np.flatnonzero(known & (plain[offsets[1:]] == plain[offsets[:-1]])):
                known[i] = any(map(str.isalpha, texts[int(i)].as_py()))
            if not model.languages:
                return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            # Neighbouring trigrams say much the same, so evidence grows with the root of their number.
            nearest, score = model.decode(sums / np.sqrt(np.maximum(size, 1))[:, None])
            names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(nearest, known)]
            return names, np.where(known, score, 0.0), known & (score < AMBIGUOUS_SCORE)

        return run

    return annotate(docs, column, "lang_pred string, score double, ambiguous boolean", make, keep_text)
