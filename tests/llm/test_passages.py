import random

from cellmeter.llm.passages import ParagraphMinHashConfig, drop_repeated_passages
from tests.compare import collect_records
from tests.llm.corpora import (
    column,
    make_corpus,
    jaccard_cluster_labels,
    random_text,
    shingles,
    replace_words,
)


def wrap_text(text: str, words_per_line: int) -> str:
    words = text.split(" ")
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, len(words), words_per_line)
    )


def test_selects_strictest_banding_that_meets_target_recall():
    bands, rows = ParagraphMinHashConfig().banding
    assert (bands, rows) == (14, 4) and (1 - 0.8**rows) ** bands <= 0.001 < (
        1 - 0.8**rows
    ) ** (bands - 1)
    assert ParagraphMinHashConfig(threshold=1).banding == (1, 64)


def test_paragraph_deduplication_matches_brute_force():
    rng = random.Random(0)
    originals = [random_text(60 + i, i) for i in range(60)]
    paragraphs = [
        replace_words(rng.choice(originals), rng.sample(range(60), rng.randrange(3)), i)
        for i in range(240)
    ]
    labels = jaccard_cluster_labels(
        [shingles(paragraph, 5) for paragraph in paragraphs]
    )
    indices_by_doc = [range(start, start + 3) for start in range(0, 240, 3)]
    texts = [
        "\n".join(["a short title", *(paragraphs[i] for i in indices)])
        for indices in indices_by_doc
    ]
    expected = [
        "\n".join(
            ["a short title", *(paragraphs[i] for i in indices if labels[i] in indices)]
        )
        for indices in indices_by_doc
    ]
    assert (
        column(drop_repeated_passages(make_corpus(texts), runs=None), "text")
        == expected
    )


def test_removes_exact_span_of_embedded_passage_at_any_offset():
    passages = [random_text(50 + i % 30, ("passage", i % 30)) for i in range(150)]
    contexts = [
        (random_text(40 + i, ("before", i)), random_text(60, ("after", i)))
        for i in range(150)
    ]
    texts = [
        f"{before} {passage} {after}"
        for passage, (before, after) in zip(passages, contexts)
    ]
    rows = collect_records(drop_repeated_passages(make_corpus(texts)), "doc_id")
    assert [row["text"] for row in rows] == texts[:30] + [
        " ".join(pair) for pair in contexts[30:]
    ]
    assert rows[31]["repeats"] == [{"first_word": 71, "end_word": 122, "source_id": 1}]
    assert (
        rows[31]["removed_words"],
        rows[1]["removed_words"],
        rows[1]["repeats"],
    ) == (51, 0, [])


def test_exact_substring_deduplication_matches_brute_force():
    rng = random.Random(0)
    texts = [f"{random_text(150, 0)} {'la ' * 70}{random_text(60, 0)}"]
    for i in range(1, 120):
        edited = replace_words(
            rng.choice(texts), rng.sample(range(280), rng.randrange(3)), i % 5
        )
        texts.append(edited)
    texts += [
        f"{random_text(9, n)} {(random_text(1 + n % 4, 'tune') + ' ') * (10 + 2 * n)}{random_text(9, -n)}"
        for n in range(1, 40)
    ]
    rng.shuffle(texts)
    first_doc_by_ngram, expected = {}, []
    for i, words in enumerate(map(str.split, texts)):
        duplicate_starts = [
            pos
            for pos in range(len(words) - 49)
            if first_doc_by_ngram.setdefault(tuple(words[pos : pos + 50]), i) < i
        ]
        expected.append(
            {pos + offset for pos in duplicate_starts for offset in range(50)}
        )
    actual = column(
        drop_repeated_passages(
            make_corpus(texts), ParagraphMinHashConfig(min_words=1_000)
        ),
        "repeats",
    )
    assert [
        {pos for span in spans for pos in range(span["first_word"], span["end_word"])}
        for spans in actual
    ] == expected


def test_detects_duplicate_passage_despite_earlier_partial_match():
    passage = random_text(50, 0)
    texts = [
        f"{random_text(40, n)} {quoted} {random_text(40, -n)}"
        for n, quoted in enumerate([random_text(49, 0), passage, passage], 1)
    ]
    assert column(drop_repeated_passages(make_corpus(texts)), "removed_words") == [
        0,
        0,
        50,
    ]


def test_removal_preserves_surrounding_line_breaks_and_can_span_lines():
    passage = random_text(70, 0)
    unique_texts = [random_text(30, i) for i in range(1, 9)]
    cases = {
        passage: passage,
        f"{unique_texts[0]} {passage}\n\n{unique_texts[1]}": f"{unique_texts[0]}\n\n{unique_texts[1]}",
        f"{unique_texts[2]}\n{passage.upper()} {unique_texts[3]}": f"{unique_texts[2]}\n{unique_texts[3]}",
        f"{passage} {unique_texts[4]} {passage}\n": f"{unique_texts[4]}\n",
        passage.replace(" ", "\n"): "",
    }
    assert column(drop_repeated_passages(make_corpus(list(cases))), "text") == list(
        cases.values()
    )


def test_keeps_short_quotes_and_repeats_within_a_document():
    quote = random_text(49, "quote")
    repeated_passage = random_text(60, "refrain")
    texts = [
        f"{random_text(40, n)} {quote} {random_text(40, -n)}" for n in range(1, 5)
    ] + [f"{repeated_passage}\n{repeated_passage}", None]
    assert column(drop_repeated_passages(make_corpus(texts)), "text") == texts


def test_removes_line_wrapped_near_duplicate_paragraphs():
    passage = random_text(90, 0)
    unique_text = random_text(30, "own")
    variants = [replace_words(passage, [45], i) for i in range(3)]
    cases = {
        wrap_text(passage, 12): wrap_text(passage, 12),
        wrap_text(variants[0], 12): "",
        f"a short title\n\n{wrap_text(variants[1], 7)}\n{unique_text}": f"a short title\n\n{unique_text}",
        variants[2]: "",
    }
    assert column(drop_repeated_passages(make_corpus(list(cases))), "text") == list(
        cases.values()
    )


def test_short_lines_are_not_merged_across_blank_lines_long_lines_or_documents():
    head = random_text(10, "head")
    tail = random_text(10, "tail")
    separated_texts = [
        f"{head}\n\n{tail}",
        f"{head}\r\n \r\n{tail}",
        head,
        tail,
        wrap_text(random_text(19, 0), 5),
        None,
    ] * 2
    separated_texts += [f"{head}\n{random_text(20, i)}\n{tail}" for i in (1, 2)]
    texts = [*separated_texts, f"{head}\n{tail}", f"{head}\n{tail}"]
    assert column(drop_repeated_passages(make_corpus(texts), runs=None), "text") == [
        *texts[:-1],
        "",
    ]
