"""Secrets, pages, languages, benchmark passages, tokens and archives on small made-up rows."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from treeblend.llm import piece_prefixes, wavelet_tokens
from treeblend.llm.benchmark_overlap import contained_passages, without_benchmark_passages
from treeblend.llm.credentials import secret_spans
from treeblend.llm.language_mix import fit_languages, language_mixtures
from treeblend.llm.main_text import main_text, main_texts
from treeblend.llm.piece_prefixes import piece_digests, tokenizer_file
from treeblend.llm.warc_fixity import fixity_audit, write_warc

ODD = [None, "", " ", "a  b ", "\n", " x", "tab\tand\nline  ", "▁▁ a▁b", "日本語 テスト", "<|endoftext|> <s>", "it's a　b", "x" * 5000]


def sampled_texts(count):
    rng = random.Random(8)
    return ["".join(rng.choice("ab  \n▁ethins日ñ0<>/.,AT'") for _ in range(rng.randrange(60))) for _ in range(count)]


def test_secrets_and_their_parts(spark):
    # All credentials here are invented.
    texts = [
        None, "host=db.example.com user=bob pwd: x7yz", "user=bob", "pwd: x7yz", 'é Token = "abcdefgh1"', "AKIA" + "Q" * 12,
        "password: short", "f" * 32, "token=" + "e" * 33 + " https://a.example/b",
    ]
    rows = secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows] == [
        "", "endpoint:0:19,identifier:20:28,weak:29:38", "", "", "assign:2:20", "access:0:16", "", "hex:0:32",
        "assign:0:39,hex:6:39,endpoint:40:59",
    ]
    assert rows[8]["base_sha256"] == hashlib.sha256(b"assign:0:39,hex:6:39").hexdigest()
    assert [r["n_assign"] for r in rows] == [0, 0, 0, 0, 1, 0, 0, 0, 1]


def test_secrets_are_counted_by_their_kind(spark):
    # All credentials here are invented.
    assign, access, code = "password=abcdefgh1", "AKIA" + "Q" * 12, "f" * 32
    texts = [f"{assign} {access} {code}", f"{code} {code} {access}", f"{access} {assign} {assign}", access]
    rows = secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in rows] == [(1, 1, 1), (0, 1, 2), (2, 1, 0), (0, 1, 0)]


def test_article_without_what_stands_beside_it(spark):
    page = (
        "<title>t</title><div id=cookie-notice>We use cookies, yes, we do</div><nav><a href=/>Home</a></nav>"
        "<div class='content'><h2>Fish &amp; chips</h2><p>A first paragraph, long enough to count, with commas.<p>And a\n second <b>one</b>, also long enough.</div>"
        "<div class=comments><p>Great article, thanks, I liked it a lot, really!</p></div><script>var x='<p>no</p>'</script>"
    )
    want = "Fish & chips\nA first paragraph, long enough to count, with commas.\nAnd a second one, also long enough."
    assert main_text(page) == want
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<p"), (4, "w", "")], "page_id long, url string, html string")
    assert [r["n_chars"] for r in main_texts(pages).orderBy("page_id").collect()] == [len(want), 0, len("<p"), 0]


def test_languages_and_mixtures(spark):
    english, german = "the cat and the dog were with them there", "der hund und die katze waren nicht bei ihnen"
    labelled = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), ("x", None)] * 5, "text string, lang string")
    texts = [english, german, None, "12 !", "", (english + " ") * 20 + (german + " ") * 20]
    found = language_mixtures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), fit_languages(labelled)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found[:5]] == ["en", "de", "und", "und", "und"]
    assert sorted(found[5]["languages"]) == ["de", "en"] and 0.4 < found[5]["score"] < 0.6


def test_benchmark_passages_with_and_without_edits(spark):
    item = "what is the distance between the two towns if the train takes four hours at sixty miles an hour"
    texts = [f"before. {item.upper()}! after", item.replace("sixty", "sixti"), item[:40], None, "", "clean text " * 50]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "yes")], "item_id long, text string")
    found = contained_passages(docs, benchmark).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found] == [(0, 7, 0), (1, 7, 1)]
    assert {r["doc_id"] for r in without_benchmark_passages(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert contained_passages(docs, benchmark.limit(0)).count() == 0


def test_pieces_equal_the_library(spark):
    file = tokenizer_file("piece_bpe_32k.model")
    model, texts = sentencepiece.SentencePieceProcessor(model_file=file), ODD + sampled_texts(3000)
    ids, ends = piece_prefixes.shared_encoder(file).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == model.encode([t or "" for t in texts])
    rows = piece_digests(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"), file).orderBy("doc_id").collect()
    decoded = [model.decode(model.encode(t)) if t else "" for t in ODD]
    assert [r["decoded_sha256"] for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in decoded]


def test_token_shards_round_trip(spark, scratch):
    file, texts = tokenizer_file("byte_bpe_50k.json"), ODD + sampled_texts(500)
    model = Tokenizer.from_file(file)
    docs = spark.createDataFrame([(3 * k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    wavelet_tokens.write_token_shards(docs, file, f"{scratch}/shards")
    start = 0
    for row, text in zip(wavelet_tokens.token_positions(spark, f"{scratch}/shards").orderBy("doc_id").collect(), texts, strict=True):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_long_documents_with_equal_or_null_ids_stay_apart(spark, scratch, monkeypatch):
    monkeypatch.setattr(wavelet_tokens, "SHARD_TOKENS", 50)
    rows = [(5, "one two " * 40), (5, "three four " * 60), (None, "x"), (None, "y " * 70), (6, "z")]
    wavelet_tokens.write_token_shards(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json"), f"{scratch}/shards")
    found = wavelet_tokens.token_positions(spark, f"{scratch}/shards").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, None, 5, 5, 6]
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]


def test_wavelet_rank_and_select():
    tokens = np.random.default_rng(1).integers(0, 90, 3000).astype(np.uint16)
    tokens[5] = 65535
    matrix = wavelet_tokens.WaveletMatrix.of(tokens)
    assert (matrix.tokens() == tokens).all() and [matrix.access(k) for k in range(0, 3000, 97)] == tokens[::97].tolist()
    assert matrix.count(7, 1000) == (tokens[:1000] == 7).sum() and matrix.count(900) == 0
    assert [matrix.locate(7, k) for k in range(matrix.count(7))] == np.flatnonzero(tokens == 7).tolist()


def test_audit_finds_only_the_damaged_records(spark, scratch):
    rows = [(k, f"http://a.example/{k}", "é" * (k * 37 % 4000)) for k in range(600)] + [(600, None, None), (601, "u", "x\r\n\r\nWARC/1.0\r\ny")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    html = F.col("html")
    damaged = F.when(F.col("page_id").isin(77, 401), F.concat(F.lit("x"), F.expr("substr(html, 3)"), F.lit("y"))).otherwise(html)
    flipped = F.when(F.col("page_id").isin(77, 401), F.regexp_replace(html, "^é", "è")).otherwise(html)
    good, copy, bad, same_size = write_warc(pages.repartition(3), f"{scratch}/archive", {"good": html, "copy": html, "bad": damaged, "same-size": flipped})
    assert fixity_audit(spark, good, copy).count() == 0
    found = fixity_audit(spark, good, bad).where("first_record is not null")
    assert {"urn:page:77", "urn:page:401"} <= {r["first_record"] for r in found.collect()}
    assert {r["first_record"] for r in fixity_audit(spark, good, same_size).collect()} == {"urn:page:77", "urn:page:401"}
    none = write_warc(pages.limit(0), f"{scratch}/empty", {"first": html, "second": html})
    assert fixity_audit(spark, *none).count() == 0
