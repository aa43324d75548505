"""Tests that the classifier identifies the license family of held-out notices and abstains on unknown licenses."""

import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from sessionrank.llm import queries
from sessionrank.llm.license_notices import RELATED_FAMILIES
from sessionrank.llm.license_scan import fit_license_model, scan_licenses
from tests.comparison import physical_plan
from tests.llm import corpus

HELD_OUT_NOTICES = {
    'Licensed under the Apache License, Version 2.0 (the "License");\n'
    "you may not use this file except\nin compliance.": "Apache",
    "# you can redistribute it and/or modify\n"
    "# it under the terms of the GNU General Public License as\n# published": "GPL",
    "Our library is distributed under the GNU Lesser General Public Licence, v3.": "LGPL",
    "The server is released under the GNU Affero General Public License 3.0!": "AGPL",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "ALL CODE IS RELEASED UNDER THE MIT LICENSE": "MIT",
    "Photos licensed under CC-BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Figures are licensed under CC BY 2.5.": "CC-BY",
    "This article is licensed under a Creative Commons "
    "Attribution-NonCommercial 4.0 International License.": "CC-BY-NC",
    "© 1999 Invented Press Ltd. All Rights Reserved": "proprietary",
    "Licensed under the Frobnicator Community License 1.1.": "unknown",
    "This work is licensed under the Quux Reciprocal Licence.": "unknown",
    "// Copyright 2009 Invented Authors. All rights reserved. Use of this source code is governed by a BSD-style\n"
    "// license that can be found in the LICENSE file.": "BSD",
    "All rights reserved. Licensed under the Frobnicator Community License.": "unknown",
    "This project is no longer licensed under the MIT License.": "none",
    "These icons are not released under the GNU General Public License.": "none",
    "The novel was published under a pseudonym.": "none",
    "He lost his license after the general meeting at MIT.": "none",
    "The Apache helicopter was released from service.": "none",
    "The rights of the public are reserved for a later chapter.": "none",
}
LICENSE_BY_KEYWORD = {
    "Apache": "Apache",
    "MIT License": "MIT",
    "GNU General": "GPL",
    "BY-NC": "CC-BY-NC",
    "rights": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    sentences = [
        template.format("Zorblax Covenant")
        for template in ("Shared under the {}.", "Governed by {}.", "{} terms")
    ]
    labeled_rows = [
        ("Zorblax", f"{text} {n}") for text in sentences for n in range(6)
    ] + [(None, "x"), ("MIT", None)]
    extra_examples = spark.createDataFrame(labeled_rows, "label string, text string")
    return fit_license_model(
        queries.read_table(spark, corpus_dir, "documents"), extra_examples
    )


def test_classifies_held_out_notices_at_end_of_long_texts(spark, model):
    cases = HELD_OUT_NOTICES | {
        "These notes are shared under the Zorblax Covenant.": "Zorblax"
    }
    texts = [f"😀 {corpus.prose(n, 3000)}\n{notice}" for n, notice in enumerate(cases)]
    scanned = scan_licenses(corpus.frame(spark, enumerate(texts)), model)
    rows = sorted(scanned.collect())
    assert dict(zip(cases, (row.license for row in rows))) == cases
    assert all(
        texts[row.doc_id][notice.start : notice.end] in cases
        for row in rows
        for notice in row.notices
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(scanned))


def notices_by_brute_force(model, paragraph: str) -> list[tuple]:
    words = re.findall(r"cc0|[^\W\d_]+", paragraph.lower().replace("licenc", "licens"))
    candidate_positions = [i for i, word in enumerate(words[2:]) if word == "under"]
    negation_positions = {
        i for i in candidate_positions if words[i] in ("not", "never", "longer")
    }
    ngrams = {
        *words,
        *(
            "not under" if i in negation_positions else " ".join(pair)
            for i, pair in enumerate(pairwise(words))
        ),
    }
    features = {
        feature_id for feature_id, ngram in enumerate(model.ngrams) if ngram in ngrams
    }
    odds = dict(
        zip(
            model.classes, np.exp(model.classifier.weights[[*features, -1]].sum(axis=0))
        )
    )
    predictions = {}
    for label, threshold, templates in zip(
        model.classes, model.classifier.thresholds, model.templates
    ):
        competing_labels = {
            label,
            "unknown",
            "none",
            *(other for group in RELATED_FAMILIES if label in group for other in group),
        }
        probability = odds[label] / sum(
            odds[competing_label] for competing_label in competing_labels
        )
        candidate_templates = [
            template["features"]
            for template in templates
            if features.issuperset(template["required"])
        ]
        similarity = max(
            (
                len(features.intersection(candidate)) / len(candidate)
                for candidate in candidate_templates
            ),
            default=0,
        )
        family = label if probability > threshold and similarity >= 0.7 else "unknown"
        predictions[label] = (
            family,
            label,
            pytest.approx(probability, abs=1e-4),
            similarity,
        )
    top_prediction = predictions[max(odds, key=odds.get)]
    notices = [
        prediction for prediction in predictions.values() if prediction[0] != "unknown"
    ]
    if {prediction[0] for prediction in notices} <= {"proprietary"} and top_prediction[
        0
    ] == "unknown":
        notices += [top_prediction] * (
            max(top_prediction[3], predictions["unknown"][3]) > 2 / 3
        )
    return [] if top_prediction[1] == "none" else notices


def test_scores_and_predictions_match_python_reference(spark, model):
    dual_license_notices = [
        "SPDX-License-Identifier: MIT OR Apache-2.0",
        "Licensed under the Apache License or the MIT License.",
    ]
    texts = [*dual_license_notices, *HELD_OUT_NOTICES]
    rows = sorted(scan_licenses(corpus.frame(spark, enumerate(texts)), model).collect())
    assert [[notice[2:] for notice in row.notices] for row in rows] == [
        notices_by_brute_force(model, t) for t in texts
    ]
    assert [row.licenses for row in rows[:2]] == [["Apache", "MIT"]] * 2


def test_classifies_full_system_license_texts(spark, model):
    license_dir = Path("/usr/share/common-licenses")
    expected = {"Artistic": "unknown", "CC0-1.0": "public-domain"}
    expected |= {
        name: name.partition("-")[0]
        for name in "Apache-2.0 BSD GFDL-1.3 GPL-2 GPL-3 LGPL-3 MPL-2.0".split()
    }
    if not all((license_dir / name).exists() for name in expected):
        pytest.skip("this system keeps no licence texts")
    docs = corpus.frame(
        spark, enumerate((license_dir / name).read_text() for name in expected)
    )
    rows = dict(zip(expected, sorted(scan_licenses(docs, model).collect())))
    assert {name: row.license for name, row in rows.items()} == expected
    assert not {"AGPL", "LGPL"} & {*rows["GPL-3"].licenses, *rows["MPL-2.0"].licenses}


def test_prediction_without_matching_template_is_unknown(spark, model):
    docs = corpus.frame(spark, [(1, "Released under the MIT License.")])
    ((notice,),) = (
        scan_licenses(docs, model._replace(min_similarity=1.01))
        .select("notices")
        .first()
    )
    assert (notice.predicted, notice.family, notice.similarity) == ("MIT", "unknown", 1)


def test_document_licenses_returns_expected_families_for_every_row(
    spark, corpus_dir, corpus_rows
):
    def get_expected_families(text: str | None) -> tuple:
        return tuple(
            sorted(
                family
                for phrase, family in LICENSE_BY_KEYWORD.items()
                if phrase in (text or "")
            )
        )

    rows = queries.document_licenses(spark, corpus_dir).collect()
    expected = Counter(
        (doc_id, get_expected_families(text)) for doc_id, text, *_ in corpus_rows
    )
    assert Counter((row.doc_id, tuple(row.licenses)) for row in rows) == expected
    assert {row.license for row in rows} == {"none", *LICENSE_BY_KEYWORD.values()}


def test_rows_with_duplicate_or_null_ids_are_classified_independently(
    strained_spark, model
):
    mit_notice = "Released under the MIT License."
    proprietary_notice = "All rights reserved."
    rows = [
        (None, mit_notice),
        (None, proprietary_notice),
        (None, None),
        (1, mit_notice),
        (1, mit_notice),
        (1, ""),
    ]
    scanned = scan_licenses(corpus.frame(strained_spark, rows, clashing=True), model)
    actual = Counter(
        map(tuple, scanned.selectExpr("doc_id", "license", "size(notices)").collect())
    )
    expected_null_id_rows = [
        (None, "MIT", 1),
        (None, "proprietary", 1),
        (None, "none", 0),
    ]
    assert actual == Counter(
        [*expected_null_id_rows, (1, "MIT", 1), (1, "MIT", 1), (1, "none", 0)]
    )


def test_empty_table_returns_no_rows(spark, empty_corpus_dir):
    assert queries.document_licenses(spark, empty_corpus_dir).collect() == []
