"""Tests that names are scored against all labels within a task, for any shared matrix size."""

import re

import pytest

from siteledger.model import STRING, schema
from siteledger.models import name_classifier
from siteledger.sources.tables import create_local_dataframe
from tests.comparison import get_physical_plan, collect_rows

WORDS = ["pile", "slab", "weld", "trench", "roof"]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (f"{WORDS[n % 5]} {WORDS[n % 3]} {n % 7}", WORDS[n % 5].title())
        for n in range(43)
    ]
    examples = create_local_dataframe(spark, rows, schema(name=STRING, label=STRING))
    return name_classifier.NameClassifier.fit(examples)


@pytest.mark.parametrize("shared_weights", [0, 15, 1000])
def test_scores_all_words_regardless_of_matrix_size(
    spark, classifier, monkeypatch, shared_weights
):
    evidence = collect_rows(classifier.evidence, "word", "label", "weight", "prior")

    def get_expected_label(name):
        scores = {}
        for word, label, weight, prior in evidence:
            if word in name.split():
                scores[label] = scores.get(label, prior) + weight
        ranked = sorted(scores, key=lambda label: (-round(scores[label], 9), label))
        return ranked[0] if ranked else classifier.commonest_label

    names = [
        f"{first} {second} {n}" for first in WORDS for second in WORDS for n in (1, 9)
    ]
    names += ["", "4", "unheard"]
    monkeypatch.setattr(name_classifier, "_SHARED_WEIGHTS", shared_weights)
    predicted = classifier.predict(
        create_local_dataframe(spark, zip(names), schema(name=STRING))
    )
    assert dict(collect_rows(predicted)) == {
        name: get_expected_label(name) for name in names
    }
    assert not re.search(
        r"hashpartitioning\(_wording#\d+, label", get_physical_plan(predicted)
    )


def test_plan_does_not_aggregate_by_wording_and_label(spark, classifier):
    predicted = classifier.predict(
        create_local_dataframe(spark, [("roof 3",)], schema(name=STRING))
    )
    assert not re.search(
        r"Keys \[2\]: \[_wording#\d+, label", get_physical_plan(predicted)
    )
    assert collect_rows(predicted) == [("roof 3", "Roof")]
