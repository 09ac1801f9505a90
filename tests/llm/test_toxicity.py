"""Test toxicity scoring and lexicon learning. The insults and obfuscated spellings are synthetic test data."""

import math
import random

import pyarrow as pa
import pytest

from clickloom.llm import corpus, queries, toxicity
from clickloom.llm.folding import fold
from clickloom.llm.toxicity import (
    BASIC_ENGLISH,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from clickloom.schemas import Schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_pandas_table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

LABELS = Schema(doc_id="bigint", label="int")


def scores(lexicon: Lexicon, *texts: str | None) -> list[float]:
    return LexiconMatcher(lexicon).scores(pa.array(texts, pa.string())).tolist()


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "id!o7",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ídi​öt",
        "@idiot!!$$",
    ],
)
def test_fold_normalises_obfuscated_spellings(disguise):
    assert fold(pa.array([f"An  {disguise},\nyes", None, disguise, " "])) == [
        "an idiot yes",
        "",
        "idiot",
        "",
    ]


def test_terms_match_whole_words_stems_and_phrases():
    lexicon = Lexicon({"loser": 9, "dolt*": 9, "get lost": 9, "slob": 9})
    assert all(scores(lexicon, "loser", "1053r", "doltish", "Get...\nLOST", "$lob"))
    assert not any(
        scores(lexicon, "closer", "losers", "adolt", "get", "lost", "", None)
    )


def test_allowlisted_phrase_suppresses_only_matches_within_its_span():
    allowlisted_score, mixed_score, toxic_score = scores(
        BASIC_ENGLISH,
        "a knee-jerk reply, sir",
        "a knee-jerk reply, jerk",
        "a very quick reply, jerk",
    )
    assert allowlisted_score == 0 and mixed_score == toxic_score > 0.5
    assert scores(BASIC_ENGLISH, "idiot proof", "drop dead gorgeous") == [0, 0]


def test_weights_are_summed_and_normalised_by_document_length():
    actual = scores(
        Lexicon({"dolt": 2, "oaf": 3}),
        "dolt oaf dolt " + "x " * 77,
        "x " * 999_979 + "oaf",
    )
    assert actual == pytest.approx([1 - math.exp(-7 / 10), 1 - math.exp(-3 / 1_000)])


def test_query_recall_and_false_positive_rate_on_held_out_documents(spark, small):
    scored = (
        queries.toxicity_scores(spark, small)
        .toPandas()
        .merge(read_pandas_table(small, "documents"))
        .merge(read_pandas_table(small, "labels"))
    )
    held_out = scored[scored.held_out]
    assert ((scored.score >= 0.5) == scored.predicted).all() and scored.score.between(
        0, 1
    ).all()
    assert held_out.query("toxic == 1 and lang == 'en'").predicted.mean() >= 0.85
    assert held_out.query("toxic == 0").predicted.mean() <= 0.02


@pytest.mark.parametrize("max_examples", [10_000, 400])
def test_learns_injected_terms_and_ignores_benign_words_in_duplicated_text(
    spark, max_examples
):
    def make_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        words = generate_text(doc_id, 80, 900).split()
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(
                rng.randrange(80),
                rng.choice(["zorp", "blug", f"snarf{chr(97 + rng.randrange(26))}"]),
            )
        return " ".join(words)

    texts = {n: make_text(n) for n in range(1_000)} | {
        5 * n: "zorp said the quiet heron blug" for n in range(200, 300)
    }
    labels = table(
        spark,
        LABELS,
        [*((n, int(n % 5 == 0)) for n in texts), (None, 1), (1, None), (0, 1)],
    )
    lexicon = learn_lexicon(
        add_conflicting_columns(make_documents(spark, texts)),
        labels,
        max_examples=max_examples,
    )
    held_out_ids = range(2_000, 2_300)
    assert [
        score >= 0.5 for score in scores(lexicon, *map(make_text, held_out_ids))
    ] == [n % 5 == 0 for n in held_out_ids]
    assert (
        scores(lexicon, "said the quiet heron") == [0]
        and scores(lexicon, "Z0RP and snarfling")[0] > 0.9
    )


def make_toxic_text(seed: int) -> str:
    return (
        f"{generate_text((seed, 'start'), 10)} zorp {generate_text((seed, 'end'), 10)}"
    )


@pytest.mark.parametrize("max_examples", [10_000, 200])
def test_heavily_duplicated_long_toxic_text_is_counted_once(spark, max_examples):
    texts = {
        n: make_toxic_text(n) if n < 60 else generate_text(n, 20) for n in range(600)
    }
    duplicates = dict.fromkeys(range(600, 900), generate_text("long", 2_200))
    labels = table(spark, LABELS, [(n, int(not 60 <= n < 600)) for n in range(900)])
    lexicon = learn_lexicon(
        make_documents(spark, texts | duplicates), labels, max_examples=max_examples
    )
    assert [
        score >= 0.5
        for score in scores(lexicon, make_toxic_text(1_000), generate_text(1_000, 20))
    ] == [True, False]
    assert lexicon == learn_lexicon(
        make_documents(spark, texts | {600: duplicates[600]}),
        labels,
        max_examples=max_examples,
    )


def test_learns_term_when_corpus_is_mostly_toxic(spark):
    docs = make_documents(
        spark,
        {n: make_toxic_text(n) if n % 10 else generate_text(n, 20) for n in range(500)},
    )
    assert (
        "zorp"
        in learn_lexicon(
            docs, table(spark, LABELS, [(n, int(n % 10 > 0)) for n in range(500)])
        ).weights
    )


def test_term_support_is_exact_across_partitions_and_stem_variants(spark):
    def digits_to_letters(number: int) -> str:
        return "".join(chr(97 + int(digit)) for digit in str(number))

    template = "zorp {0} snarfa {0} x{0} snarfb y{0} {1} blug {0} glorp {2}"
    rows = [
        (
            n,
            int(n < 300),
            template.format(
                digits_to_letters(n),
                digits_to_letters(n % 100),
                digits_to_letters(n % 70),
            ),
        )
        for n in range(400)
    ]
    examples_df = table(spark, Schema(LABELS, text="string"), rows).repartition(5)
    empty_texts_df = table(
        spark, Schema(LABELS, text="string"), [(-1, 1, None), (-2, 1, "")]
    )
    matches = [
        ("snarfa", "snarf*"),
        ("snarfb", "snarf*"),
        *((word, word) for word in ("blug", "glorp", "zorp")),
    ]
    support_df = toxicity._compute_term_support(
        examples_df.union(empty_texts_df),
        table(spark, Schema(word="string", term="string"), matches),
    )
    assert dict(support_df.collect()) == {
        "snarf*": 300,
        "blug": 100,
        "glorp": 70,
        "zorp": 1,
    }


def test_deduplicates_per_label_using_max_text_per_id(spark):
    docs = make_documents(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (2, "b"),
            (3, "a"),
            (4, "a"),
            (5, None),
            (6, None),
            (None, "c"),
        ],
    )
    labels = table(
        spark,
        LABELS,
        [(1, 0), (1, 1), (2, 1), (3, 1), (4, 0), (5, 0), (6, 0), (7, 1), (None, 1)],
    )
    deduped_df = corpus.deduplicate_labels(add_conflicting_columns(docs), labels)
    assert sorted(collect_sorted_rows(deduped_df, "doc_id", "label")) == [
        (1, 1),
        (3, 1),
        (4, 0),
        (5, 0),
    ]


def test_handles_edge_case_rows_and_keeps_default_lexicon_without_labels(spark):
    docs = add_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS.items(), *[(None, "fine"), (1, "you idiot")] * 2]
        ),
        "toxicity",
    )
    assert learn_lexicon(docs, LABELS.empty(spark)) == BASIC_ENGLISH
    assert learn_lexicon(docs, table(spark, LABELS, [(-7, 1)])) == BASIC_ENGLISH
    assert collect_sorted_rows(
        score_toxicity(docs).where("toxicity <> 0"), "doc_id"
    ) == [(1,), (1,)]
    assert collect_sorted_rows(drop_toxic(docs, BASIC_ENGLISH)) == collect_sorted_rows(
        docs.where("doc_id IS DISTINCT FROM 1")
    )
    assert not score_toxicity(make_documents(spark, [])).collect() and scores(
        Lexicon({}), "idiot"
    ) == [0]
