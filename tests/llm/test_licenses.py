import itertools
import random
import textwrap

import pytest

from cellmeter.llm.license_texts import LICENSE_TEMPLATES
from cellmeter.llm.licenses import find_matching_blocks, scan_licenses
from cellmeter.operators.literals import create_literal_df
from tests.compare import values
from tests.llm.corpora import column, make_corpus, random_text


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_similarity_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)

    def sample_words(count: int) -> list[str]:
        return rng.choices("abcdef", weights=[8, 5, 3, 2, 1, 1], k=count)

    templates = [sample_words(count) for count in (1, 2, 3, 5, 6, 8, 9, 12, 14)]
    texts = [sample_words(2 * n) for n in range(50)]
    expected = []
    for (doc_id, text), (label, template) in itertools.product(
        enumerate(texts), enumerate(templates)
    ):
        template_bigrams = set(itertools.pairwise(template))
        for start in range(0, len(text), 14):
            overlap = len(
                template_bigrams & set(itertools.pairwise(text[start : start + 29]))
            )
            if overlap and 100 * overlap >= percent * len(template_bigrams):
                expected.append(
                    (doc_id, start, str(label), overlap / len(template_bigrams))
                )

    template_rows = [
        (str(label), " ".join(template)) for label, template in enumerate(templates)
    ]
    templates_df = create_literal_df(spark, template_rows, "label string, text string")
    assert values(
        find_matching_blocks(
            make_corpus([" ".join(text) for text in texts]), templates_df, percent / 100
        )
    ) == sorted(expected)


def test_detects_every_license_notice_in_a_wrapped_comment():
    comments = [
        textwrap.fill(text, 30, subsequent_indent=" * ")
        for _, text in LICENSE_TEMPLATES
    ]
    texts = [
        f"{random_text(7 * i, i)}\n{comment}" for i, comment in enumerate(comments)
    ]
    actual = column(scan_licenses(make_corpus(texts)), "labels")
    assert all(
        label in labels.split(",")
        for (label, _), labels in zip(LICENSE_TEMPLATES, actual, strict=True)
    )


def test_edited_notice_scores_by_containment_and_truncated_notice_scores_zero():
    notice = next(text for label, text in LICENSE_TEMPLATES if label == "isc")
    docs = make_corpus(
        [notice.replace("purpose", "reason"), notice[: len(notice) // 2]]
    )
    assert values(scan_licenses(docs), "doc_id", "labels", "score") == [
        (0, "isc", 17 / 19),
        (1, "", 0.0),
    ]


def test_counts_all_phrase_occurrences_on_word_boundaries():
    docs = make_corpus(
        [
            "(MIT-License) or General\nPublic LICENSE; mit license",
            "submit license, mit licenseé",
            None,
        ]
    )
    assert values(scan_licenses(docs).drop("text")) == [
        (0, 8, 3, 0, 6, "gpl,mit", "gpl,mit", 1.0),
        (1, 4, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
