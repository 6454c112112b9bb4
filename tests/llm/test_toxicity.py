"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import pytest

from tests.llm.support import documents, random_text
from tests.support import collect_row_counts, create_df
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import THRESHOLD, Lexicon, learn_lexicon, make_scorer

score = make_scorer(Lexicon())


@pytest.mark.parametrize(
    "disguised",
    [
        "YOU, STUPID!! LOSER$$$",
        "you 5tup1d 1053r",
        "you $tup!d lo$er",
        "you \N{CYRILLIC SMALL LETTER DZE}tupid l\N{GREEK SMALL LETTER OMICRON}ser",
        "you ｓｔｕｐｉｄ lo\N{ZERO WIDTH SPACE}ser",
    ],
)
def test_obfuscation_does_not_change_score(disguised):
    assert score(disguised) == score("you stupid loser") > THRESHOLD


@pytest.mark.parametrize(
    "text", ["", "an oxymoron, closer", "trash can, pond scum", "5417 10107"]
)
def test_substrings_allowlisted_phrases_and_numbers_score_zero(text):
    assert score(text) == 0


def test_allowlist_applies_only_within_matched_phrase():
    assert (
        score("pond scum scum trash trash can")
        == score("pond weed scum trash tin can")
        > 0
    )


def test_score_decreases_with_length_and_single_term_is_below_threshold():
    scores = [
        score("idiot moron scum " + random_text(0, word_count))
        for word_count in (0, 200, 5000)
    ]
    assert 1 > scores[0] > scores[1] > THRESHOLD > scores[2] > 0
    assert 0 < score("idiot") < THRESHOLD
    assert score(random_text(0, 50_000) + " idiot" * 1000) > THRESHOLD


def test_overlapping_terms_count_once_and_empty_lexicon_scores_zero():
    overlapping_scorer = make_scorer(
        Lexicon({"zorg*": 0.5, "zorgle*": 1.0, "zorgles": 0.7})
    )
    assert overlapping_scorer("zorgles zorgles") == make_scorer(
        Lexicon({"zorgles": 1.0})
    )("zorgles zorgles")
    assert make_scorer(Lexicon({}, ()))("idiot") == 0


def test_learn_lexicon_finds_stems_and_ignores_other_words_in_duplicated_document(
    spark,
):
    toxic_texts = [
        f"{random_text(n, 30)} zorg{'abcd'[n % 4]} x{n} zorg{'efgh'[n % 4]}"
        for n in range(12)
    ]
    texts = [
        *toxic_texts,
        *[toxic_texts[0]] * 30,
        *(random_text(n, 40) for n in range(100, 200)),
    ]
    label_rows = [
        *((n, int(n < 42)) for n in range(len(texts))),
        (0, 0),
        (None, 1),
        (50, None),
    ]
    labels_df = create_df(spark, label_rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(documents(spark, enumerate(texts)), labels_df, Lexicon({}))
    assert lexicon.weights == {"zorg*": 1.0}


def test_held_out_labels_are_predicted(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    held_out_df = (
        toxicity_scores(spark, medium_data).filter("held_out").join(labels_df, "doc_id")
    )
    confusion = collect_row_counts(held_out_df, "toxic", "predicted")
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )
    assert confusion[1, 1] >= 10
