"""Detect licence notices with a trained paragraph classifier, scored using only Spark SQL functions.

A logistic regression over each paragraph's word unigrams and bigrams scores each licence family against its
related families, the unknown class and the no-licence class, so a paragraph can match several families. A family
is confirmed only if its calibrated probability exceeds a threshold and the paragraph contains its name and most
of one of its templates. A paragraph with no confirmed family is labelled ``unknown`` if it resembles a notice.
"""

import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exp,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sessionrank.functions.frames import evaluate_once, literal
from sessionrank.llm.expressions import create_literal_table, let, cumulative_sums
from sessionrank.llm.groups import bounded_sample
from sessionrank.llm.license_model import Classifier, fit_classifier
from sessionrank.llm.license_notices import (
    MENTION_CUES,
    NO_LICENSE,
    RELATED_FAMILIES,
    PROPRIETARY,
    UNKNOWN,
    Example,
    Template,
    built_in_examples,
    templates,
)
from sessionrank.llm.locators import LOCATOR, ensure_parquet_scan, select_with_locators
from sessionrank.llm.texts import select_id_and_text
from sessionrank.operators.skew import repartition_if_small

# Split only after a blank line or a line that ends a sentence, so line-wrapped notices stay in one paragraph.
_PARAGRAPH_BREAK = r"\n(?<=[.!?\n]\r?\n)"
_STOP_WORDS = frozenset(
    "a an and any are as at be by for from in is it of on or that the this to was with".split()
)


@dataclass(frozen=True)
class LicenseConfig:
    """Training limits and decision thresholds for the licence classifier.

    Attributes:
        max_examples: Maximum number of training paragraphs, applied separately to the corpus and the labelled table.
        background_documents: Number of corpus documents sampled for background paragraphs.
        max_features: Maximum number of n-grams in the model, which bounds the broadcast size.
        false_accept_rate: Allowed false positive rate for a family, on held-out other licences and on other prose.
        min_similarity: Fraction of a template's n-grams required to confirm its family.
        min_resemblance: An unconfirmed paragraph matching more than this fraction of a template is reported as unknown.
    """

    max_examples: int = 2000
    background_documents: int = 200
    max_features: int = 20_000
    false_accept_rate: float = 0.05
    min_similarity: float = 0.7
    min_resemblance: float = 2 / 3


class LicenseModel(NamedTuple):
    """A trained model: class labels, n-gram vocabulary, classifier weights and per-class templates.

    The last two classes are not licence families. Each template holds the vocabulary indices of its n-grams
    (``features``) and of the n-grams in its licence's name, which must all match (``required``).
    """

    classes: list[str]
    ngrams: list[str]
    classifier: Classifier
    templates: list[list[dict[str, list[int]]]]
    min_similarity: float
    min_resemblance: float


def _paragraphs(docs: DataFrame, *keys: str) -> DataFrame:
    """Split documents into one row per paragraph, with the ``keys`` columns, ``start``, ``end`` and ``text``."""

    def add_end_offsets(parts: Column) -> Column:
        ends = cumulative_sums(transform(parts, lambda part: length(part) + 1))
        return zip_with(
            parts,
            ends,
            lambda part, end: struct((end - 1).alias("end"), part.alias("text")),
        )

    paragraphs = docs.select(
        *keys, inline(let(split("text", _PARAGRAPH_BREAK), add_end_offsets))
    )
    return paragraphs.select(
        *keys, (col("end") - length("text")).alias("start"), "end", "text"
    )


def _words() -> Column:
    """Tokenize ``text`` into lowercase words and ``cc0``. Version numbers are dropped as irrelevant to the family."""
    return regexp_extract_all(lower("text"), lit(r"\p{L}+(?:0(?<=cc0))?"), 0)


def _ngrams(words: Column) -> Column:
    """Return distinct unigrams and bigrams. Negations such as "never released under" all yield "not under"."""

    def build_ngrams(tokens: Column) -> Column:
        def build_bigram(word: Column, index: Column) -> Column:
            is_negation = word.isin("not", "never", "longer") & (
                get(tokens, index + 2) == "under"
            )
            return when(is_negation, "not under").otherwise(
                concat_ws(" ", word, get(tokens, index + 1))
            )

        return array_union(tokens, transform(tokens, build_bigram))

    return let(
        transform(words, lambda word: replace(word, lit("licenc"), lit("licens"))),
        build_ngrams,
    )


def _content_words(ngram: str) -> list[str]:
    return [word for word in ngram.split() if word not in _STOP_WORDS and len(word) > 1]


def _collect_ngrams(spark: SparkSession, texts: set[str]) -> dict[str, list[str]]:
    """Map each text to its unigrams followed by its bigrams, using the same tokenization as the scan."""
    texts_df = create_literal_table(
        spark, [{"text": text} for text in texts], "text: string"
    )
    return dict(texts_df.select("text", _ngrams(_words())).collect())


def fit_license_model(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    config: LicenseConfig = LicenseConfig(),
) -> LicenseModel:
    """Train on the built-in notices, ``labelled`` paragraphs (``label``, ``text``) and negatives from the corpus.

    Paragraphs from a bounded sample of ``docs`` that resemble no template are used as negative examples.
    Labelled paragraphs may add families and also serve as templates. About 20% of examples are held out for
    calibration.
    """
    spark, user_rows = docs.sparkSession, []
    if labelled is not None:
        user_rows = bounded_sample(
            labelled.select("label", "text").dropna(), "text", config.max_examples
        ).collect()
    examples = [
        *built_in_examples(),
        *(Example(label, text, text) for label, text in user_rows),
    ]
    all_templates = [
        *templates(),
        *(
            Template(*row)
            for row in user_rows
            if row.label not in (UNKNOWN, NO_LICENSE)
        ),
    ]
    texts = [item.text for item in (*examples, *all_templates)]
    ngrams = _collect_ngrams(
        spark,
        {*texts, *(part for item in all_templates for part in (item.name, item.link))},
    )
    text_terms = [ngrams[text] for text in texts]

    # Exclude other licence names from the vocabulary, so "unknown" is learned as the absence of a known name.
    family_terms = [
        terms
        for example, terms in zip(examples, text_terms)
        if example.label not in (UNKNOWN, NO_LICENSE)
    ]
    known_terms = MENTION_CUES.union(*family_terms, *text_terms[len(examples) :])
    candidates = [
        terms for ex, terms in zip(examples, text_terms) if ex.label != UNKNOWN
    ] + text_terms[len(examples) :]
    counts = Counter(
        term
        for terms in candidates
        for term in terms
        if not known_terms.isdisjoint(_content_words(term))
    )
    vocabulary = {
        ngram: index
        for index, (ngram, _) in enumerate(counts.most_common(config.max_features))
    }
    features = [
        [vocabulary[term] for term in terms if term in vocabulary]
        for terms in text_terms
    ]
    features, template_features = features[: len(examples)], features[len(examples) :]

    sample = _paragraphs(
        bounded_sample(select_id_and_text(docs), "doc_id", config.background_documents)
    )
    in_vocabulary = array_intersect(
        _ngrams(_words()), literal(list(vocabulary), "array<string>")
    )
    background = sample.select(xxhash64("text").alias("origin"), in_vocabulary).orderBy(
        "origin"
    )
    for origin, matches in background.take(config.max_examples):
        matches = {vocabulary[ngram] for ngram in matches}
        if not matches or all(
            len(matches.intersection(t)) <= config.min_resemblance * len(t)
            for t in template_features
        ):
            examples.append(Example(NO_LICENSE, "", str(origin)))
            features.append(sorted(matches))

    families = sorted({template.label for template in all_templates} - {UNKNOWN})
    classes = [*families, UNKNOWN, NO_LICENSE]
    labels = np.array([classes.index(example.label) for example in examples])
    held_out = np.array(
        [zlib.crc32(example.origin.encode()) % 5 == 0 for example in examples]
    )
    shape = len(vocabulary), len(classes)
    classifier = fit_classifier(
        features, labels, held_out, shape, len(families), config.false_accept_rate
    )
    by_class = [[] for _ in classes]
    for template, indices in zip(all_templates, template_features):
        name_words = [
            word
            for word in ngrams[template.name]
            if " " not in word and word != "license"
        ]
        required = [
            vocabulary[ngram]
            for ngram in name_words + ngrams[template.link][-1:]
            if ngram in vocabulary
        ]
        by_class[classes.index(template.label)] += (
            [{"features": indices, "required": required}] if indices else []
        )
    return LicenseModel(
        classes,
        list(vocabulary),
        classifier,
        by_class,
        config.min_similarity,
        config.min_resemblance,
    )


def _with_features(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each paragraph's feature indices. Paragraphs with none are dropped, as they score as ordinary text."""
    # Every model n-gram contains one of these words, so the prefilter never drops a paragraph that has a feature.
    cues = {ngram for ngram in model.ngrams if " " not in ngram}
    cues |= {
        _content_words(ngram)[0]
        for ngram in model.ngrams
        if cues.isdisjoint(ngram.split())
    }
    cues |= {cue.replace("licens", "licenc") for cue in cues}
    has_cue = expr(
        f"exists(words, word -> word IN ({', '.join(map(repr, sorted(cues)))}))"
    )
    candidates = evaluate_once(paragraphs, words=_words()).where(has_cue)
    ngrams = candidates.select(
        *LOCATOR, "start", "end", explode(_ngrams(col("words"))).alias("ngram")
    )
    rows = [
        {"ngram": ngram, "feature": index} for index, ngram in enumerate(model.ngrams)
    ]
    vocabulary = create_literal_table(
        paragraphs.sparkSession, rows, "ngram: string, feature: int"
    )
    by_paragraph = ngrams.join(broadcast(vocabulary), "ngram").groupBy(
        *LOCATOR, "start", "end"
    )
    return by_paragraph.agg(sort_array(collect_set("feature")).alias("features"))


def _logits(model: LicenseModel) -> Column:
    *weights, intercepts = model.classifier.weights.round(6).tolist()
    weight_matrix = literal(weights, "array<array<double>>")
    return aggregate(
        "features",
        literal(intercepts, "array<double>"),
        lambda acc, feature: zip_with(
            acc, weight_matrix[feature], lambda total, weight: total + weight
        ),
    )


def _class_predictions(model: LicenseModel) -> Column:
    """Return ``family, predicted, probability, similarity`` per class. ``family`` is unknown unless confirmed."""

    def get_competing_classes(name: str) -> list[int]:
        group = {name, UNKNOWN, NO_LICENSE}.union(
            *[group for group in RELATED_FAMILIES if name in group]
        )
        return [index for index, other in enumerate(model.classes) if other in group]

    def score_template(template: Column) -> Column:
        has_name = size(array_except(template["required"], "features")) == 0
        return when(
            has_name,
            size(array_intersect(template["features"], "features"))
            / size(template.features),
        )

    def score_class(spec: Column, index: Column) -> Column:
        odds = transform(
            spec["rivals"],
            lambda other: exp(col("logits")[other] - col("logits")[index]),
        )
        probability = 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)
        similarity = coalesce(
            array_max(transform(spec["templates"], score_template)), lit(0.0)
        )
        passthrough = [spec[name].alias(name) for name in ("label", "threshold")]
        return struct(
            *passthrough, probability.alias("chance"), similarity.alias("share")
        )

    def apply_thresholds(score: Column) -> Column:
        confirmed = (score["chance"] > score["threshold"]) & (
            score["share"] >= model.min_similarity
        )
        values = (
            when(confirmed, score["label"]).otherwise(UNKNOWN),
            score["label"],
            score["chance"],
            score["share"],
        )
        names = "family", "predicted", "probability", "similarity"
        return struct(*[value.alias(name) for value, name in zip(values, names)])

    class_specs = [
        {
            "label": name,
            "threshold": threshold,
            "rivals": get_competing_classes(name),
            "templates": class_templates,
        }
        for name, threshold, class_templates in zip(
            model.classes, model.classifier.thresholds, model.templates
        )
    ]
    templates_type = "array<struct<features: array<int>, required: array<int>>>"
    fields = f"label: string, threshold: double, rivals: array<int>, templates: {templates_type}"
    return transform(
        transform(literal(class_specs, f"array<struct<{fields}>>"), score_class),
        apply_thresholds,
    )


def _detect_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per notice and family: ``file, row, start, end, family, predicted, probability, similarity``."""
    scored = evaluate_once(
        _with_features(_paragraphs(docs, *LOCATOR), model), logits=_logits(model)
    )
    argmax = expr("int(array_position(logits, array_max(logits))) - 1")
    preds = evaluate_once(
        scored.where(argmax != model.classes.index(NO_LICENSE)),
        verdicts=_class_predictions(model),
    )
    top_pred, unknown_pred = (
        col("verdicts")[index] for index in (argmax, model.classes.index(UNKNOWN))
    )
    resembles_notice = (
        greatest(top_pred["similarity"], unknown_pred["similarity"])
        > model.min_resemblance
    )
    confirmed = F.filter("verdicts", lambda pred: pred["family"] != UNKNOWN)
    has_no_grant = forall(confirmed, lambda pred: pred["family"] == PROPRIETARY)
    is_unknown = has_no_grant & resembles_notice & (top_pred["family"] == UNKNOWN)
    notices = when(is_unknown, array_append(confirmed, top_pred)).otherwise(confirmed)
    return preds.select(*LOCATOR, "start", "end", inline(notices))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``doc_id``, ``license``, ``licenses`` and ``notices`` for each input row. Empty input gives no rows.

    ``notices`` are in text order, with offsets in code points. ``licenses`` lists their distinct families.
    ``license`` is, in order of precedence: the family of the first confirmed grant, ``unknown`` for a grant of
    unknown family, ``proprietary`` if rights are only reserved, or ``none`` (including for null or empty text).
    Ties between families in one paragraph are broken alphabetically.

    Each row is classified independently, even if its id is null or duplicated. Other columns are not read.
    Texts may be of any length and are held in memory whole only until they are split into paragraphs.
    """
    df = select_with_locators(ensure_parquet_scan(docs)).withColumn(
        "file", xxhash64("file")
    )
    notices = _detect_notices(repartition_if_small(df), model)
    sorted_notices = sort_array(collect_list(struct(*notices.drop(*LOCATOR).columns)))
    notices_by_doc = notices.groupBy(*LOCATOR).agg(sorted_notices.alias("notices"))
    df = df.join(notices_by_doc, LOCATOR, "left").select(
        "doc_id", coalesce("notices", array()).alias("notices")
    )
    families = col("notices.family")
    fallbacks = array(lit(UNKNOWN), lit(PROPRIETARY))
    by_precedence = concat(
        array_except(families, fallbacks), array_intersect(fallbacks, families)
    )
    primary_family = coalesce(get(by_precedence, 0), lit(NO_LICENSE))
    distinct_families = sort_array(array_distinct(families))
    return df.select(
        "doc_id",
        primary_family.alias("license"),
        distinct_families.alias("licenses"),
        "notices",
    )
