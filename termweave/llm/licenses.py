"""Scan documents for licence notices, paragraph by paragraph.

Logistic regression on word unigrams and bigrams predicts each paragraph's licence family. Platt scaling
converts its margin over the ``unknown`` class into a calibrated probability. A prediction is accepted
only if the paragraph also contains most of one of that family's templates. Everything runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    crc32,
    desc,
    exp,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from termweave.llm.columns import (
    bind,
    bounded_sample,
    normalized_words,
    row_key,
    shingles,
    repartition_if_small,
    text_or_empty,
)
from termweave.llm.license_texts import (
    CLAUSES,
    GRANT_PHRASES,
    LEGAL_KEYWORDS,
    LICENSE_NAMES,
    HARD_NEGATIVES,
)
from termweave.operators.vectorizers import Vocabulary
from termweave.sources.literals import create_dataframe
from termweave.sources.scratch import cached, materialize, scratch_scope

UNKNOWN = "unknown"
LABELLED_SCHEMA = "family string, text string"
# A line break ends a paragraph, unless the next line starts with a lowercase letter.
PARAGRAPH_BREAK = r"\n(?![ \t]*\p{Ll})"
MAX_TEMPLATE_BYTES = 8 << 20
MIN_FEATURE_COUNT = 8
TRAINING_TASKS = 2


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier with its templates, calibration parameters and thresholds.

    ``classifier`` scores ``families`` followed by ``unknown``; ``slope`` and ``intercept`` calibrate the margin.
    A notice must reach ``min_probability``, and ``min_similarity`` to one of its family's templates.
    """

    families: list[str]
    template_bigrams: list[list[list[str]]]
    classifier: PipelineModel
    slope: float
    intercept: float
    min_probability: float = 0.5
    min_similarity: float = 0.7


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notice templates as ``family`` and ``text`` columns."""
    names = [
        (family, name) for family, names in LICENSE_NAMES.items() for name in names
    ]
    grant_rows = [
        (family, f"{grant} {name}") for family, name in names for grant in GRANT_PHRASES
    ]
    clause_rows = [
        (family, clause) for family, clauses in CLAUSES.items() for clause in clauses
    ]
    return create_dataframe(spark, LABELLED_SCHEMA, *zip(*grant_rows, *clause_rows))


def _split_paragraphs() -> Column:
    return split(text_or_empty(), PARAGRAPH_BREAK)


def bootstrap_examples(
    templates: DataFrame,
    docs: DataFrame,
    n_variants: int = 24,
    max_background: int = 4000,
) -> DataFrame:
    """Generate training paragraphs (``family``, ``text``) when no labelled data is available.

    The ``unknown`` examples are the hard negatives plus one paragraph from each of up to ``max_background``
    documents. Each template and hard negative is augmented into ``n_variants`` examples: about 10% of words
    are dropped, and many get a background paragraph as a prefix so that common words predict no class.
    """
    sampled_paragraph = bind(
        _split_paragraphs(), lambda parts: parts[pmod(F.hash("doc_id"), size(parts))]
    )
    background = bounded_sample(
        docs.select("doc_id", sampled_paragraph.alias("text")), max_background, "doc_id"
    )
    background = materialize(
        background.filter(~lower("text").rlike("|".join(LEGAL_KEYWORDS)))
    )
    prefixes = background.groupBy(
        pmod(F.hash("doc_id"), max_background).alias("draw")
    ).agg(F.min("text"))

    negatives = create_dataframe(
        docs.sparkSession,
        LABELLED_SCHEMA,
        [UNKNOWN] * len(HARD_NEGATIVES),
        HARD_NEGATIVES,
    )
    seeds = templates.select("family", "text").union(negatives)
    seeds = seeds.withColumn("variant", explode(sequence(lit(1), lit(n_variants))))
    seeds = seeds.withColumn("draw", pmod(xxhash64("text", "variant"), max_background))
    sampled_words = F.filter(
        split("text", " "), lambda _, i: xxhash64("text", "variant", i) % 10 != 0
    )
    augmented = seeds.join(prefixes.toDF("draw", "lead_in"), "draw", "left")
    augmented = augmented.select(
        "family", concat_ws(" ", "lead_in", sampled_words).alias("text")
    )
    return augmented.union(background.select(lit(UNKNOWN), "text"))


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    ngrams = bind(
        normalized_words(text_or_empty()),
        lambda words: concat(words, shingles(words, 2)),
    )
    return paragraphs.withColumn("terms", ngrams)


def _with_best_family(
    ngrams: DataFrame, classifier: PipelineModel, n_families: int
) -> DataFrame:
    """Add the top-scoring family's index (``best``) and its log-odds margin over ``unknown`` (``lead``)."""
    scored = classifier.transform(ngrams).withColumn(
        "scores", vector_to_array(col("rawPrediction"))
    )
    max_score = array_max(F.slice("scores", 1, n_families))
    best_index = (array_position("scores", max_score) - 1).cast("int")
    return scored.withColumns(
        {"best": best_index, "lead": max_score - col("scores")[n_families]}
    )


def _bigrams_by_family(templates: DataFrame) -> dict[str, list[list[str]]]:
    if (
        templates.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates are broadcast and may have {MAX_TEMPLATE_BYTES} bytes at most"
        )
    bigrams = bind(
        normalized_words(text_or_empty()),
        lambda words: array_distinct(shingles(words, 2)),
    )
    by_family: dict[str, list[list[str]]] = {}
    for family, template in sorted(
        templates.filter(col("family") != UNKNOWN).select("family", bigrams).collect()
    ):
        if template:
            by_family.setdefault(family, []).append(template)
    return by_family


def _fit_classifier(
    training: DataFrame, is_notice: Column, max_features: int
) -> PipelineModel:
    n_notices, n_others = training.agg(
        count_if(is_notice), count_if(~is_notice)
    ).first()
    terms = training.select("label", explode(array_distinct("terms")).alias("term"))
    counts = terms.groupBy("term").agg(
        count_if(is_notice).alias("notices"), count_if(~is_notice).alias("others")
    )
    # Drop generic n-grams: a long paragraph would contain them all, and they would outweigh its notice.
    is_predictive = col("notices") >= greatest(
        2 * col("others") * n_notices / n_others, lit(MIN_FEATURE_COUNT)
    )
    top_terms = (
        counts.filter(is_predictive)
        .orderBy(desc("notices"), "term")
        .limit(max_features)
        .collect()
    )
    vectorizer = (
        Vocabulary(tuple(row.term for row in top_terms)).stage().setBinary(True)
    )
    regression = LogisticRegression(
        family="multinomial", regParam=3e-3, elasticNetParam=0.1, maxIter=30
    )
    regression.setParams(featuresCol="counts", probabilityCol="", predictionCol="")
    return PipelineModel([vectorizer, regression.fit(vectorizer.transform(training))])


@scratch_scope()
def train_license_model(
    examples: DataFrame,
    templates: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 20_000,
) -> LicenseModel:
    """Train on up to ``max_examples`` paragraphs (``family``, ``text``), holding out a quarter for calibration.

    The features are the ``max_features`` most frequent n-grams that are predictive of notices. A null
    family, or one without a template, is treated as ``unknown``.
    """
    bigrams = _bigrams_by_family(templates)
    families = list(bigrams)
    family_position = nullif(
        array_position(lit(families).cast("array<string>"), col("family")), lit(0)
    )
    sample = _with_ngrams(
        materialize(bounded_sample(examples, max_examples, "text"))
    ).select(
        "terms",
        coalesce(family_position - 1, lit(len(families))).cast("double").alias("label"),
        (crc32(text_or_empty()) % 4 == 0).alias("held_out"),
    )
    is_notice = col("label") < len(families)
    with cached(sample.repartition(TRAINING_TASKS)) as labelled:
        if (
            labelled.agg(size(collect_set(struct("held_out", is_notice)))).first()[0]
            < 4
        ):
            raise ValueError(
                "the examples hold too few notices or other paragraphs to learn from"
            )
        classifier = _fit_classifier(
            labelled.filter(~col("held_out")), is_notice, max_features
        )
        calibration_data = _with_best_family(
            labelled.filter("held_out"), classifier, len(families)
        ).select(
            array_to_vector(array("lead")).alias("features"),
            is_notice.cast("double").alias("label"),
        )
        platt = LogisticRegression(regParam=1e-4, maxIter=15).fit(calibration_data)
    return LicenseModel(
        families,
        list(bigrams.values()),
        classifier,
        float(platt.coefficients[0]),
        platt.intercept,
    )


def _classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    texts = repartition_if_small(docs).select(row_key().alias("key"), "text")
    paragraphs = _with_ngrams(
        texts.select("key", posexplode(_split_paragraphs()).alias("paragraph", "text"))
    )
    scored = _with_best_family(paragraphs, model.classifier, len(model.families))
    scored = scored.withColumn(
        "probability", 1 / (1 + exp(-(model.slope * col("lead") + model.intercept)))
    )

    schema = "best int, predicted string, templates array<array<string>>"
    lookup = create_dataframe(
        docs.sparkSession,
        schema,
        range(len(model.families)),
        model.families,
        model.template_bigrams,
    )
    # Templates are far larger than most paragraphs, so null the join key below the probability threshold.
    keyed = scored.withColumn(
        "best", when(col("probability") >= model.min_probability, col("best"))
    )
    overlaps = transform(
        "templates",
        lambda bigrams: size(array_intersect(bigrams, "terms")) / size(bigrams),
    )
    joined = keyed.join(broadcast(lookup), "best", "left").withColumn(
        "similarity", array_max(overlaps)
    )
    is_confirmed = col("similarity") >= model.min_similarity
    return joined.withColumn(
        "family", when(is_confirmed, col("predicted")).otherwise(UNKNOWN)
    )


def scan_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the ``text`` and licence ``family`` (or ``unknown``) per ``doc_id`` and zero-based ``paragraph``.

    ``probability`` is the calibrated probability that the paragraph is a notice. If it meets the threshold,
    ``similarity`` is the highest fraction of bigrams that any of the family's templates has in the paragraph.
    Ties between families go to the first by name. Null or empty text yields one unknown paragraph, and
    long paragraphs are not truncated. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    classified = _classify_paragraphs(docs, model)
    return classified.select(
        "key.doc_id", "paragraph", "text", "family", "probability", "similarity"
    )


def scan_documents(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Aggregate the notices from :func:`scan_paragraphs` into ``n_notices`` and sorted ``families`` per document.

    ``family``, ``probability`` and ``similarity`` come from the notice with the highest similarity, or are
    ``unknown`` and null if there is none. Duplicate rows yield one result. Paragraphs are aggregated
    map-side, so only one small row per document is shuffled.
    """
    is_notice = col("family") != UNKNOWN
    best_notice = F.max(when(is_notice, struct("similarity", "probability", "family")))
    n_copies = count_if(col("paragraph") == 0)
    per_document = _classify_paragraphs(docs, model).groupBy("key")
    summary = per_document.agg(
        (count_if(is_notice) / n_copies).cast("long").alias("n_notices"),
        sort_array(collect_set(when(is_notice, col("family")))).alias("families"),
        coalesce(best_notice["family"], lit(UNKNOWN)).alias("family"),
        best_notice["probability"].alias("probability"),
        best_notice["similarity"].alias("similarity"),
    )
    return summary.select("key.doc_id", *summary.columns[1:])
