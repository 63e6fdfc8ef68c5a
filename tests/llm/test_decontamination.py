"""Tests for benchmark decontamination. All questions and names are fictional."""

from cellmeter.llm.decontamination import drop_contaminated, flag_contaminated
from tests.compare import values
from tests.llm.corpora import make_benchmark, column, make_corpus, random_text

QUESTION_TEMPLATE = "{0} drives {2} {4} to visit {1}, then {1} drives {3} {4} to visit {0}. How far did {0} and {1} go in all?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Ann", "Bob", 12, 5, "km")
ESSAY = random_text(120, "essay")


def make_corpus_with_passages(*passages: str):
    return make_corpus(
        [
            f"{random_text(30, n)} {passage} {random_text(30, -n)}"
            for n, passage in enumerate(passages, 1)
        ]
    )


def test_matching_ignores_case_punctuation_and_line_breaks():
    reformatted = "“" + BENCHMARK_ITEM.replace(",", " —").replace(" ", "\n") + "”"
    docs = make_corpus_with_passages(
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower(),
        BENCHMARK_ITEM.title(),
        reformatted,
    )
    actual = values(
        flag_contaminated(docs, make_benchmark(ESSAY, BENCHMARK_ITEM, BENCHMARK_ITEM)),
        "item_ids",
        "coverage",
        "reparameterised",
    )
    assert actual == [([1, 2], 1.0, False)] * 5


def test_detects_items_with_substituted_names_numbers_and_units():
    substitutions = [
        ("Éva", "Tom", "1,250.5", "seven", "miles"),
        ("Bob", "Ann", 3, 4, "m"),
    ]
    docs = make_corpus_with_passages(
        *(QUESTION_TEMPLATE.format(*params) for params in substitutions)
    )
    assert (
        values(
            flag_contaminated(docs, make_benchmark(BENCHMARK_ITEM)),
            "coverage",
            "reparameterised",
        )
        == [(1.0, True)] * 2
    )


def test_inconsistent_substitutions_are_not_flagged():
    inconsistent_text = "Eve drives 3 km to visit Tom, then Sue drives 4 miles to visit Max. How far did Kim and Lou go in all?"
    docs = make_corpus_with_passages(
        inconsistent_text, QUESTION_TEMPLATE.format("Eve", "Eve", 3, 3, "km")
    )
    assert column(
        flag_contaminated(docs, make_benchmark(BENCHMARK_ITEM)), "contaminated"
    ) == [False, False]


def test_long_items_require_a_thirteen_word_overlap():
    docs = make_corpus_with_passages(
        *(" ".join(ESSAY.split()[40 : 40 + count]) for count in (13, 12, 0))
    )
    assert values(drop_contaminated(docs, make_benchmark(ESSAY)), "doc_id") == [
        (1,),
        (2,),
    ]


def test_short_items_require_a_full_match_and_trivial_items_are_ignored():
    english = "what colour is a ripe lemon"
    chinese = "今天天气很好我们去公园"
    items = make_benchmark(english, "Yes it is", None, "", "1 2 3 4 5 6 7 8 9", chinese)
    docs = make_corpus_with_passages(
        english.capitalize(),
        english[:-6],
        "Yes it is",
        "9 8 7 6 5 4 3 2 1",
        f"他说{chinese}吧",
    )
    assert column(flag_contaminated(docs, items), "item_ids") == [[0], [], [], [], [5]]


def test_matches_do_not_cross_document_boundaries():
    words = random_text(8, 0).split()
    docs = make_corpus([" ".join(words[:4]), " ".join(words[4:])]).coalesce(1)
    assert column(
        flag_contaminated(docs, make_benchmark(random_text(8, 0))), "contaminated"
    ) == [False, False]


def test_handles_empty_benchmark_and_null_item_id():
    assert values(
        flag_contaminated(make_corpus_with_passages(BENCHMARK_ITEM), make_benchmark()),
        "contaminated",
    ) == [(False,)]
    null_id_benchmark = make_corpus([BENCHMARK_ITEM], [None], "item_id")
    assert values(
        flag_contaminated(make_corpus_with_passages(BENCHMARK_ITEM), null_id_benchmark),
        "contaminated",
        "item_ids",
    ) == [(True, [])]
