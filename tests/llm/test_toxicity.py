"""Tests for the toxicity lexicon and model. All insults in this module are synthetic test data."""

import pytest

from pricewatch.llm.jobs import toxicity_scores
from pricewatch.llm.toxic_lexicon import EXCEPTION_PHRASES, SEED_TERMS, Lexicon
from pricewatch.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text

SEED_LEXICON = Lexicon(SEED_TERMS, EXCEPTION_PHRASES)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def collect_scores(model, docs_df):
    return dict(docs_df.select("doc_id", model.score("text")).collect())


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!", ["idiot*"]),
        ("1d10t, l0s3r", ["idiot*", "loser"]),
        ("$tup!d", ["stupid"]),
        ("ѕсum and mοrоn", ["moron*", "scum"]),
        ("ｓｃｕｍ 𝐣𝐞𝐫𝐤 du​mb", ["dumb", "jerk", "scum"]),
        ("trash$$$ clown!!", ["clown", "trash"]),
        ("you piece  of\nshit", ["piece of shit"]),
        ("Scunthorpe's oxymoron is closer", []),
        ("pond scum in the trash cans", []),
        ("a trash can for trash", ["trash"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_ignores_exception_phrases(text, terms):
    assert SEED_LEXICON.match([text.encode()]).to_pylist()[0]["terms"] == terms


def test_weight_is_summed_over_all_occurrences():
    [result] = Lexicon({"a": 0.25, "b c": 1.0}).match([b"a a b c, d"]).to_pylist()
    assert (result["weight"], result["n_words"]) == (1.5, 5)
    assert Lexicon({}).match([b"a"]).to_pylist()[0]["weight"] == 0


def test_learned_stems_match_unseen_forms_and_scores_are_length_normalized(
    spark, documents
):
    def generate_insults(i):
        return " ".join(f"zorp{suffix}" for suffix in ("abcdef"[i % 6], "ghjkm"[i % 5]))

    toxic_rows = [
        (100 + i, f"{generate_text(i)} {generate_insults(i)} wuzzock")
        for i in range(40)
    ]
    clean_rows = [
        (200 + i, f"{generate_text(-i)} wuz{'abcde'[i % 5]}") for i in range(200)
    ]
    near_duplicates = [
        (1000 + i, f"{toxic_rows[0][1]} harmless {i}") for i in range(300)
    ]
    labels = [
        (doc_id, int(not 200 <= doc_id < 1000))
        for doc_id, _ in toxic_rows + clean_rows + near_duplicates
    ]
    docs_df = documents(toxic_rows + clean_rows + near_duplicates + EDGE_CASE_DOCUMENTS)
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, [*labels, (1, 1), (2, None), (None, 0)])
    )
    test_rows = [
        (20, f"{generate_text('a')} zorpz z0rpy zorpx"),
        (21, f"{generate_text('a', 20_000)} zorpz zorpy zorpx"),
        (22, f"{generate_text('a', 2000)} {'wuzzock ' * 80}"),
        (23, f"{generate_text('a')} harmless harmless wuzx wuzy wuzzy"),
    ]
    scores = collect_scores(model, documents(test_rows + EDGE_CASE_DOCUMENTS))
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} == {20, 22}
    assert scores[1] == scores[2] == scores[23] == 0


def test_falls_back_to_seed_terms_without_labels(spark, documents):
    docs_df = documents(
        [(1, "You stupid idiot, you worthless moron!"), (2, generate_text(1))]
    )
    model = fit_toxicity_model(docs_df, create_labels_df(spark, []))
    scores = collect_scores(model, docs_df)
    assert scores[1] > 0.7 > scores[2]
    assert collect_scores(model, documents([])) == {}


def test_classifies_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.02
    assert positive_rate_by_label[1] > 0.8
