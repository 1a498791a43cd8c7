"""The language of texts, from what they say and where they come from.

Three kinds of evidence meet in one posterior for each text: the likelihood of its
letter trigrams, the language that its markup or metadata declares, and a prior from
its host.  The likelihoods are fitted on a bounded sample of declared texts.  How far
declarations can be trusted and which languages a host carries is then learned from
all texts by grouped aggregation; a host seen rarely leans on its address suffix, a
rare suffix on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.main_text import extract_main_text
from fleetlens.llm.shingles import byte_runs, few_rows
from fleetlens.llm.tables import match, read, stored, unused
from fleetlens.llm.url_filter import host_of

LANGUAGES = ("en", "de", "fr", "es")
BUCKETS = 1 << 13
# Trigrams of a text are not independent: this many count as one.
TRIGRAMS_PER_OBSERVATION = 8.0
# By how much (in log-likelihood) chance must explain a text better before it is no language.
DOUBT = 2.0
# The language that a page declares on its root element.
ROOT_LANGUAGE = r"""(?i)<html(?:\s[^>]*?)?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]+)"""


class Trigrams:
    """Hashed letter trigrams of lower-cased texts; other ASCII characters separate words."""

    def __init__(self):
        letters = np.arange(256)
        letters[[x for x in range(128) if not chr(x).isalpha()]] = 32
        self.letters = letters.astype(np.uint32)

    def runs(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Trigram buckets of consecutive texts, and each text's bounds in them."""
        for data, bounds in byte_runs(pc.utf8_lower(pc.fill_null(texts, ""))):
            x = self.letters[data]
            if len(x) < 3:
                yield np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
                continue
            codes = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
            # Runs of separators say nothing, nor do trigrams across two texts.
            use = (x[1:-1] != 32) & ((x[:-2] != 32) | (x[2:] != 32))
            for back in (1, 2):
                ends = bounds[1:-1] - back
                use[ends[(ends >= 0) & (ends < len(use))]] = False
            places = np.concatenate([[0], np.cumsum(use)])
            yield ((codes[use] * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64), places[np.minimum(bounds, len(use))]


def fit_trigrams(texts: DataFrame, languages: tuple[str, ...], texts_per_language: int) -> np.ndarray:
    """Log-probabilities of the trigram buckets in each language, and of chance in the last row.

    ``texts`` has ``declared, text``; about ``texts_per_language`` rows of each language are
    used, drawn one by one, so that a text found in many rows brings no more than its share.
    """
    declared = texts.where(F.col("declared").isin(*languages))
    numbers = {r["declared"]: r["n"] for r in declared.groupBy("declared").agg(F.count("*").alias("n")).collect()}
    share = F.coalesce(*[F.when(F.col("declared") == x, F.lit(texts_per_language / n)) for x, n in numbers.items()], F.lit(0.0))
    chosen = declared.where(F.rand(seed=5) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, counts = Trigrams(), np.zeros((len(languages), BUCKETS), np.int64)
        for batch in few_rows(batches):
            for i, language in enumerate(languages):
                own = batch.column(1).filter(pc.equal(batch.column(0), language))
                for buckets, _ in trigrams.runs(own):
                    counts[i] += np.bincount(buckets, minlength=BUCKETS)
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])], names=["language", "bucket", "n"])

    counts = np.full((len(languages), BUCKETS), 0.5)
    for language, bucket, n in (chosen.select("declared", "text").mapInArrow(count, "language long, bucket long, n long")
                                .groupBy("language", "bucket").agg(F.sum("n")).collect()):
        counts[language, bucket] += n
    chance = np.full((1, BUCKETS), 1 / BUCKETS)
    return np.log(np.concatenate([counts / counts.sum(1, keepdims=True), chance]))


def _text_evidence(model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, scores = Trigrams(), np.ascontiguousarray(model.T.astype(np.float32))
        for batch in few_rows(batches):
            found = []
            for buckets, bounds in trigrams.runs(batch.column(batch.num_columns - 1)):
                sums = np.zeros((len(bounds) - 1, scores.shape[1]))
                some = np.flatnonzero(np.diff(bounds))
                if len(some):
                    sums[some] = np.add.reduceat(scores[buckets], bounds[some], axis=0, dtype=np.float64)
                found.append(sums / TRIGRAMS_PER_OBSERVATION)
            if found:
                sums = np.concatenate(found)
                lists = pa.ListArray.from_arrays(np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), sums.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*batch.schema.names[:-1], "evidence"])

    return run


def _softmax(scores: Column) -> Column:
    most = F.array_max(scores)
    weights = F.transform(scores, lambda x: F.exp(x - most))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def identify_languages(texts: DataFrame, id_col: str, text: Column, declared: Column, host: Column, suffix: Column,
                       languages: tuple[str, ...] = LANGUAGES, texts_per_language: int = 5000, trust: float = 20.0,
                       least_probability: float = 0.5) -> DataFrame:
    """``id, language, probability, accepted`` for each row of ``texts``.

    ``declared`` is the language of the markup or metadata, ``host`` and ``suffix`` tell
    where a text comes from; any may be null, which is then a value of its own.
    ``trust`` is the number of texts after which a host, suffix or declaration counts as
    much as what stands above it.  A text without letters, or whose letters look clearly
    more like chance than like any of the languages, has the language ``und`` and is not accepted;
    neither is one whose best language stays under ``least_probability``.  Rows that repeat
    an id are judged each for itself.
    """
    n = len(languages)
    rows = texts.select(F.col(id_col).alias("id"), F.lower(F.substring(declared, 1, 2)).alias("declared"), host.alias("host"), suffix.alias("suffix"), text.alias("text"))
    model = fit_trigrams(rows.select("declared", "text"), languages, texts_per_language)
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.drop("text").dtypes) + ", evidence array<double>"
    scored = rows.mapInArrow(_text_evidence(model), schema)
    scored = stored(scored.withColumn("likely", _softmax(F.slice("evidence", 1, n))), "text_evidence")

    found = F.array(*[F.sum(F.col("likely")[i]) for i in range(n)]).alias("found")
    texts_in = [x or 0.0 for x in scored.agg(found).first()["found"]]
    n_texts = sum(texts_in)

    def prior(above: Column) -> Column:
        """Shares of the languages, as if `trust` more texts had come in the shares `above`."""
        return F.transform(F.col("found"), lambda x, i: (x + trust * F.get(above, i)) / (trust + F.aggregate("found", F.lit(0.0), lambda a, b: a + b)))

    overall = F.array(*[F.lit((x + 1) / (n_texts + n)) for x in texts_in])
    suffixes = scored.groupBy("suffix").agg(found).select("suffix", prior(overall).alias("above"))
    hosts = match(scored.groupBy("host", "suffix").agg(found), suffixes, "suffix")
    hosts = hosts.select(F.struct("host", "suffix").alias("origin"), prior(F.col("above")).alias("host_prior"))
    in_language = F.array(*[F.lit(x + trust) for x in texts_in])
    share = F.aggregate("found", F.lit(0.0), lambda a, b: a + b) / max(n_texts, 1.0)
    declarations = scored.groupBy("declared").agg(found).select(
        "declared", F.transform("found", lambda x, i: (x + trust * share) / F.get(in_language, i)).alias("declaration"))

    judged = match(match(scored.withColumn("origin", F.struct("host", "suffix")), hosts, "origin"), declarations, "declared")
    posterior = _softmax(F.transform("host_prior", lambda x, i: F.get("evidence", i) + F.log(x) + F.log(F.get("declaration", i))))
    judged = judged.withColumn("posterior", posterior).withColumn("probability", F.array_max("posterior"))
    chance = F.get("evidence", F.lit(n))
    speech = (chance < 0) & (F.array_max(F.slice("evidence", 1, n)) > chance - DOUBT)
    best = F.get(F.array(*map(F.lit, languages)), (F.array_position("posterior", F.col("probability")) - 1).cast("int"))
    return judged.select(F.col("id").alias(id_col), F.when(speech, best).otherwise("und").alias("language"), "probability",
                         (speech & (F.col("probability") >= least_probability)).alias("accepted"))


def _of_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents carry a declared language and a source, which stands for the host; they have no address."""
    return identify_languages(docs, id_col, F.col("text"), F.col("lang"), F.col("source"), F.lit(None).cast("string"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether it is in one of the corpus's languages."""
    return _of_documents(read(spark, tables_dir, "documents"))


def identify_page_languages(pages: DataFrame, id_col: str = "page_id", **options) -> DataFrame:
    """``id, language, probability, accepted`` for each row of ``pages``, which has ``url`` and ``html``.

    The main text speaks for itself; the root element's ``lang``, the host and the last
    label of its name add what they are known for.  Pages without an address share one
    prior, as do hosts that are numbers.  ``options`` go to ``identify_languages``.
    """
    host = host_of(F.col("url"))
    suffix = F.regexp_extract(host, r"\.([^.0-9][^.]*)$", 1)
    declared = F.regexp_extract("html", ROOT_LANGUAGE, 1)
    told = pages.select(F.col(id_col).alias("id"), F.when(declared != "", declared).alias("declared"), host.alias("host"),
                        F.when(suffix != "", suffix).alias("suffix"), "html")
    return identify_languages(extract_main_text(told), "id", F.col("text"), F.col("declared"), F.col("host"), F.col("suffix"),
                              **options).withColumnRenamed("id", id_col)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored page, from its text, markup and address."""
    return identify_page_languages(read(spark, tables_dir, "pages"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents in one of the corpus's languages, each row judged for itself.

    Rows are told apart by all that the verdict depends on, so equal keys have equal verdicts.
    """
    judged = unused(docs, "_judged")
    rows = docs.withColumn(judged, F.struct("doc_id", F.sha2("text", 256).alias("digest"), "lang", "source"))
    rejected = _of_documents(rows, judged).where("not accepted").select(judged).distinct()
    return rows.join(rejected, judged, "left_anti").drop(judged)
