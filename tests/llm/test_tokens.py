"""Token operators against the tokenizers library itself."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import tokenized_documents
from folio.llm.chunk_encoding import encode_and_decode
from folio.llm.token_cache import count_tokens
from folio.llm.token_files import pack, read_tokens, unpack, write_tokens
from folio.plans.storage import new_location

# Made up for the test: special tokens, unusual spaces, marks and letters, and a long text.
TEXTS = [
    "The idea, the IDEA <|endoftext|> x", "<|ENDOFTEXT|>", "H̱ é Å", "don't I'M it's 12,5 €5 «a»", "a b c　 c\x1cd",
    "İstanbul ΣΑΣ", "", "  \n", " a  b   c \n d\n \n e\n\n f \n", "x'sT a'Re", "日本語 テスト", "a<|b ÀÉ.. --Ça!", "a\n b\n\nc ", "tab\tx  y", None,
    "several words of a text " * 800 + "z" * 3000, "several words of a text " * 30 + "with another end",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3 - 5, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(4)


def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = Tokenizer.from_file(path)
    return path, found, {i * 3 - 5: found.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_is_exact(docs, name):
    path, tokenizer, ids = library(name)
    for row in encode_and_decode(docs, path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id]
        assert (row.n_tokens, row.decoded) == (len(ids[row.doc_id]), tokenizer.decode(ids[row.doc_id], skip_special_tokens=False))


def test_counts_come_from_the_cache_the_second_time(spark, docs):
    path, _, ids = library("byte_bpe_50k.json")
    cache = new_location(spark, "test-cache")
    docs = docs.union(docs.withColumn("doc_id", docs.doc_id + 1000))
    want = {r.doc_id: (len((r.text or "").encode()), len(ids[(r.doc_id + 5) % 1000 - 5])) for r in docs.collect()}
    for _ in range(2):
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, cache).collect()} == want
    stored = spark.read.option("recursiveFileLookup", "true").parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len(set(t or "" for t in TEXTS))


def test_token_files_round_trip(spark, docs):
    path, _, ids = library("word_bpe_49k.json")
    folder = new_location(spark, "test-tokens")
    write_tokens(docs, path, folder)
    start = 0
    for row in sorted(read_tokens(spark, folder).collect(), key=lambda r: r.doc_id):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, [*ids[row.doc_id], 1])
        start += row.n_tokens


def test_packing_of_all_lengths():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 9], np.uint32)
    for n in range(len(numbers) + 1):
        control, data = pack(numbers[:n])
        assert unpack(control, data, n).tolist() == numbers[:n].tolist()
    assert len(data) == 1 + 1 + 2 + 2 + 3 + 4 + 4 + 1 + 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = library("word_bpe_49k.json")[0]
    folder = new_location(spark, "test-empty")
    write_tokens(empty, path, f"{folder}/files")
    assert read_tokens(spark, f"{folder}/files").count() == encode_and_decode(empty, path).count() == 0
    assert count_tokens(empty, path, f"{folder}/cache").count() == 0


def test_the_corpus_keeps_ids_and_decoded_texts(spark, docs):
    _, tokenizer, ids = library("word_bpe_49k.json")
    for row in tokenized_documents(spark, docs, "").collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id]
        assert row.decoded == tokenizer.decode(ids[row.doc_id], skip_special_tokens=False)
