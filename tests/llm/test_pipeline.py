"""All stages of the corpus pipeline on a small made-up folder of tables."""

import random

import sentencepiece

import corpus_pipeline
from treeblend.llm.piece_prefixes import tokenizer_file

WORDS = {
    "en": "the of and to in is that it was for on are with they be this from have or by one had not but what all were when we there can".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird".split(),
}


def prose(rng, lang, words):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "er", "es"]) for _ in range(words))


def test_each_stage_removes_what_it_should(spark, scratch):
    rng = random.Random(3)
    docs = [[k, prose(rng, lang, 90), lang, "a", 0] for k, lang in enumerate(["en", "de"] * 20)]
    item = prose(rng, "en", 30)
    docs += [
        [50, "12345 ... 678", None, "a", 0], [51, None, None, "a", 0], [52, "", "en", None, 0],  # no language
        [53, docs[0][1].replace(" the ", " a ", 1), "en", "b", 0],  # a near copy of the first one, as one long line
        [54, docs[2][1] + "\n" + prose(rng, "en", 60), "en", "b", 0],  # its first line repeats
        [55, prose(rng, "en", 40) + " " + item + " " + prose(rng, "en", 40), "en", "b", 0],  # a benchmark passage
        [56, prose(rng, "de", 80), None, "b", 0],
    ]
    for d in docs:
        d[4] = len(d[1] or "")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    stored = spark.read.parquet(f"{scratch}/documents.parquet")
    known = corpus_pipeline.known_language(spark, stored, scratch)
    assert known.columns == stored.columns
    langs = {r["doc_id"]: r["lang"] for r in known.collect()}
    assert set(langs) == {d[0] for d in docs} - {50, 51, 52} and langs[56] == "de"

    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == set(range(40)) | {54, 56}
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    assert model.decode(found[0]["ids"]) == docs[0][1] and model.decode(found[54]["ids"]) == docs[44][1].split("\n")[1]
