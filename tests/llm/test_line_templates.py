from cellmeter.llm.line_templates import (
    drop_template_lines,
    find_recurring_templates,
    strip_boilerplate,
)
from tests.compare import values
from tests.llm.corpora import (
    column,
    make_corpus,
    jaccard_cluster_labels,
    random_text,
    shingles,
    replace_words,
)

# The names are fictional.
BYLINES = [
    f"Posted by {name} on 2024-03-0{day} in the news"
    for day, name in enumerate("Ann Bob Cy Di Ed Flo".split())
]
BODIES = [random_text(12, i) for i in range(6)]


def test_template_line_is_kept_only_in_first_document():
    docs = make_corpus(
        [f"{byline}\n\n{body}\n{byline}" for byline, body in zip(BYLINES, BODIES)]
    )
    assert values(find_recurring_templates(docs)) == [
        ("Posted by <*> on <*> in the news", 6)
    ]
    assert values(drop_template_lines(docs), "doc_id", "text", "removed_lines") == [
        (0, f"{BYLINES[0]}\n\n{BODIES[0]}\n{BYLINES[0]}", 0),
        *((doc_id, f"\n{BODIES[doc_id]}", 2) for doc_id in range(1, 6)),
    ]
    assert (
        column(drop_template_lines(docs, keep_first=False), "removed_lines") == [2] * 6
    )


def test_separates_frequent_and_rare_templates_from_prose_in_same_leaf():
    frequent = [
        f"Sent from my {random_text(1, n % 7)} phone by {random_text(1, n)} with much love"
        for n in range(900)
    ]
    rare = [
        f"Sent from the desk of {random_text(1, n)} at our head office"
        for n in range(5)
    ]
    docs = make_corpus(
        [*frequent, *rare, *(f"Sent from {random_text(8, -n)}" for n in range(1, 50))]
    )
    assert values(find_recurring_templates(docs)) == [
        ("Sent from my <*> phone by <*> with much love", 900),
        ("Sent from the desk of <*> at our head office", 5),
    ]


def test_duplicate_documents_internal_repeats_and_numeric_lines_are_not_boilerplate():
    texts = [BODIES[0]] * 9 + [
        "\n".join([BODIES[1]] * 9),
        *BYLINES[:4],
        *(f"{n} {n}.5 {n}%" for n in range(9)),
        None,
    ]
    assert column(drop_template_lines(make_corpus(texts)), "text") == texts


def test_drops_only_documents_emptied_by_stripping():
    first_text = f"{BYLINES[0]}\n{random_text(80, 'first')}"
    docs = make_corpus(
        [first_text, *BYLINES[1:], first_text, f"{BYLINES[1]}\n{BODIES[0]}", "", None]
    )
    assert values(strip_boilerplate(docs)) == [
        (0, first_text),
        (6, first_text),
        (7, BODIES[0]),
        (8, ""),
        (9, None),
    ]


def test_strips_boilerplate_from_near_duplicates_but_preserves_shared_content():
    story = "\n".join(random_text(30, ("story", line)) for line in range(6))
    bodies = [
        random_text(80, "other"),
        *(replace_words(story, [20 * i], i) for i in range(8)),
    ]
    texts = [f"{BYLINES[0]}\n{body}" for body in bodies]
    assert column(strip_boilerplate(make_corpus(texts)), "text") == [
        texts[0],
        *bodies[1:],
    ]


def test_strips_template_heavy_pages_that_are_not_near_duplicates():
    template = "\n".join(random_text(30, ("template", line)) for line in range(5))
    # The template is 60 to 75% of each page.
    bodies = [random_text(num_words, num_words) for num_words in range(50, 101)]
    pages = [f"{template}\n{body}" for body in bodies]
    assert jaccard_cluster_labels([shingles(page, 5) for page in pages]) == list(
        range(len(pages))
    )
    assert column(strip_boilerplate(make_corpus(pages)), "text") == [
        pages[0],
        *bodies[1:],
    ]


def test_transitive_near_duplicates_keep_their_template():
    bodies = [random_text(200, "chain")]
    for step in range(15):
        bodies.append(replace_words(bodies[-1], range(12 * step, 12 * step + 12), step))
    pages = [f"{BYLINES[0]}\n{body}" for body in bodies]
    assert set(jaccard_cluster_labels([shingles(page, 5) for page in pages])) == {0}
    assert column(strip_boilerplate(make_corpus(pages)), "text") == pages


def test_strips_unrelated_pages_with_duplicate_or_null_ids():
    pages = [f"{byline}\n{body}" for byline, body in zip(BYLINES, BODIES)]
    texts = column(
        strip_boilerplate(make_corpus(pages, ids=[1, 1, 1, None, None, None])), "text"
    )
    assert (
        len(set(texts) & set(pages)),
        len(set(texts) & set(BODIES)),
        len(texts),
    ) == (1, 5, 6)
