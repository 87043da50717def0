"""The language of texts, from several pieces of evidence joined by Bayes' rule.

* The text: a naive Bayes model over hashed character trigrams, fitted on texts with a
  declared language.
* The declared language (a page's markup, a column) and the address suffix: how often each
  value goes with each language, counted over all rows.
* The host: its mix of languages, counted over all rows and smoothed towards its domain's
  mix, and that towards the mix of everything.

Counts take each row's language from its text alone, so a wrong declaration shows as such.

Defined results: evidence that is null says nothing; a text without letters leaves the
decision to the rest; without any evidence the most common language wins; ties go to the
language first by name.  If no row declares a language, no language is found for any.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitmart.llm.tables import texts_of, with_arrow_columns, written

#: Hashed trigrams that the text model tells apart.
BUCKETS = 1 << 16
#: Trigrams of a text are not independent; all together count as this many at most.
EFFECTIVE_TRIGRAMS = 40.0
#: Two-letter codes of languages (ISO 639-1).  Other declarations are no languages to fit, so
#: the model has a bounded size whatever the data declare.
LANGUAGE_CODES = """
aa ab ae af ak am an ar as av ay az ba be bg bh bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz
ee el en eo es et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu
ja jv ka kg ki kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my
na nb nd ne ng nl nn no nr nv ny oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw
ta te tg th ti tk tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
""".split()
NO_LETTERS = re.compile(r"[\W\d_]+")


def trigram_buckets(text: str) -> np.ndarray:
    """Buckets of the text's trigrams of letters; a space stands for whatever is no letter."""
    plain = " " + NO_LETTERS.sub(" ", text.lower()).strip() + " "
    if len(plain) < 3:
        return np.empty(0, np.int64)
    c = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = (c[:-2] * np.uint64(0x9E3779B1) + c[1:-1] * np.uint64(0x85EBCA77) + c[2:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(48)).astype(np.int64)


def _trigram_chances(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            counts += np.bincount(trigram_buckets(text.as_py()), minlength=BUCKETS)
    smoothed = counts + 0.5
    log = np.log(smoothed / smoothed.sum()).astype(np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([log], pa.list_(pa.float32()))], names=["language", "log"])


def fit_text_model(frame: DataFrame, text: str, declared: str, rows: int = 4000) -> tuple[list[str], np.ndarray]:
    """Languages by name and the log probability of each trigram bucket in each.

    Fitted on texts with a declared language: of each language, however rare, those with the
    smallest hashes, at least ``rows`` different ones or all that there are.  Their trigrams
    are counted on the executors.
    """
    code = F.regexp_extract(F.lower(F.col(declared)), "^([a-z]{2})(?:[-_]|$)", 1)  # "en" of "en-GB"
    labelled = frame.where(code.isin(*LANGUAGE_CODES) & F.col(text).isNotNull()).select(
        code.alias("language"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    sizes = written(labelled.groupBy("language").agg(F.approx_count_distinct("hash", 0.02).alias("texts")), "language-sizes")
    # Hashes are spread evenly, so a share of their range holds that share of a language's texts.
    # The margin covers the estimated size and chance.
    place = F.col("hash") / F.lit(2.0 ** 64) + 0.5
    sample = labelled.join(sizes, "language").where(place * F.col("texts") <= 1.2 * rows + 50).groupBy("language", "hash").agg(F.first("text").alias("text"))
    found = sample.groupBy("language").applyInArrow(_trigram_chances, "language string, log array<float>").toPandas().sort_values("language")
    return list(found["language"]), np.stack(found["log"]) if len(found) else np.zeros((0, BUCKETS), np.float32)


def _over(total: Column) -> Callable[[Column], Column]:
    return lambda x: x / total


def identify(
    frame: DataFrame, text: str, declared: str | None = None, suffix: str | None = None,
    host: str | None = None, domain: str | None = None, model: tuple[list[str], np.ndarray] | None = None,
    smoothing: float = 5.0, keep_text: bool = False,
) -> DataFrame:
    """Adds ``language``, its ``probability``, ``text_language`` (what the text alone says) and ``has_letters``.

    ``declared``, ``suffix``, ``host`` and ``domain`` name columns of strings; one left out is
    no evidence.  ``smoothing`` is the weight, in rows, of the wider group's mix in a narrower
    group's.  The result is written once, without ``text`` unless ``keep_text`` is set.
    """
    languages, table = model or fit_text_model(frame, text, declared)
    kept = [c for c in frame.columns if (keep_text or c != text) and c.lower() not in ("language", "probability", "text_language", "has_letters")]
    shared = frame.sparkSession.sparkContext.broadcast(table)
    column = frame.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        scores, letters = [], []
        for x in texts_of(batch.column(column)):
            found = trigram_buckets(x)
            score = shared.value[:, found].sum(axis=1, dtype=np.float64) * min(1.0, EFFECTIVE_TRIGRAMS / max(1, len(found)))
            scores.append(score - score.max(initial=-np.inf))
            letters.append(len(found) > 0)
        return [pa.array(scores, pa.list_(pa.float64())), pa.array(letters, pa.bool_())]

    evidence = {"_declared": declared, "_suffix": suffix, "_domain": domain, "_host": host}
    scored = with_arrow_columns(frame, [T.StructField("_text", T.ArrayType(T.DoubleType())), T.StructField("has_letters", T.BooleanType())], compute)
    if not languages:
        return scored.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_language"), "has_letters")
    names = F.array(*[F.lit(x) for x in languages])
    says = F.when(F.col("has_letters"), F.array_position(F.col("_text"), F.array_max("_text")).cast("int"))
    rows = written(scored.select(
        *kept, "_text", "has_letters", says.alias("_says"),
        *[(F.lower(F.col(c)) if c else F.lit(None).cast("string")).alias(k) for k, c in evidence.items()]), "language-evidence")

    each = range(1, len(languages) + 1)
    votes = [F.count_if(F.col("_says") == i).alias(f"n{i}") for i in each]
    total = sum((F.col(f"n{i}") for i in each), F.lit(0))
    # One row for each value, domain or host; all sums are combined before they are shuffled.
    overall = rows.agg(*votes).first()  # one number for each language
    of_all = F.array(*[F.lit(n) for n in overall])
    mix = F.array(*[F.lit((n + 1) / (sum(overall) + len(languages))) for n in overall])
    out = rows

    def counted(key: str) -> DataFrame:
        # Written, so Spark knows its size and moves the rows only for a table too large to send around.
        counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*votes)
        return written(counts.select(key, F.array(*[F.col(f"n{i}") for i in each]).alias(f"{key}_n"), total.alias(f"{key}_total")), "language-counts")

    for key in ("_declared", "_suffix"):
        if evidence[key]:
            # P(value | language), up to what is the same for all languages.
            out = out.join(counted(key), key, "left")
    for key in ("_domain", "_host"):
        if evidence[key]:
            out = out.join(counted(key), key, "left")
            smoothed = F.zip_with(f"{key}_n", mix, lambda n, p: n + smoothing * p)
            smoothed = F.transform(smoothed, _over(F.col(f"{key}_total") + smoothing))
            mix = F.when(F.col(f"{key}_total").isNull(), mix).otherwise(smoothed)
    log = F.zip_with(F.transform(mix, lambda p: F.log(p)), "_text", lambda a, b: a + b)
    for key in ("_declared", "_suffix"):
        if evidence[key]:
            chance = F.zip_with(f"{key}_n", of_all, lambda n, m: F.log((n + 0.5) / (m + 1.0)))
            log = F.when(F.col(f"{key}_n").isNull(), log).otherwise(F.zip_with(log, chance, lambda a, b: a + b))
    best = F.array_max("_log")
    return out.withColumn("_log", log).select(
        *kept,
        F.element_at(names, F.array_position("_log", best).cast("int")).alias("language"),
        (1 / F.aggregate(F.transform("_log", lambda x: F.exp(x - best)), F.lit(0.0), lambda a, b: a + b)).alias("probability"),
        F.when(F.col("_says").isNotNull(), F.element_at(names, F.col("_says"))).alias("text_language"),
        "has_letters",
    )
