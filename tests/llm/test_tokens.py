"""Both encoders against the libraries that define the ids, and exact round trips."""

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from docland.llm import bpe, text_chunks, token_files
from tests.llm.rows import documents, odd_texts


def _random_texts(count=1500):
    chosen = random.Random(5)
    signs = "aab \n\t  .,'sé漢🙂 \x1c01 ́tThe"
    return ["".join(chosen.choice(signs) for _ in range(chosen.randrange(50))) for _ in range(count)]


def test_merge_replay_equals_the_library_and_decodes_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(bpe.default_ranks()),
                                special_tokens={})
    texts = odd_texts() + _random_texts()
    rows = bpe.decode(bpe.encode(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_pieces_whose_merges_overlap_or_come_early():
    # A made-up table in which "abc" ranks before "bc", so that a merge brings up a pair of lower rank.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"bc": 257, b"aa": 258, b"aaaa": 259, b"ca": 260}
    replay = bpe.MergeReplay(ranks)
    chosen = random.Random(2)
    pieces = list({"".join(chosen.choice("abc") for _ in range(chosen.randrange(1, 14))).encode() for _ in range(3000)})
    assert [np.frombuffer(ids, "<u4").tolist() for ids in replay.pieces(pieces)] == [replay.one(p) for p in pieces]


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1000])
def test_codes_of_any_length_round_trip(count):
    values = np.random.default_rng(count).integers(0, 2**32, count) >> np.random.default_rng(1).integers(0, 32, count)
    values = values.astype(np.uint32)
    assert token_files.unpack(*token_files.pack(values), count).tolist() == values.tolist()


def test_token_files_hold_the_ids_of_the_library_in_order(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = odd_texts() + _random_texts(300)
    # Made-up texts that quote a special token, and words that touch marks and line ends in many ways.
    texts += ["a<|endoftext|>b", "<|endoftext|>", "x <|endoftext|> <|endoftext|>y\n", " <|endoftext|>"]
    texts += [f" Über.\n{mark}Été{mark}\n\nx{mark}y\n Ça\n z's{mark}\n" for mark in ("", ".", "?!", "\n", " ", "'", "1", "\t")]
    token_files.write_token_files(documents(spark, texts), str(tmp_path / "files"))
    path = str(tmp_path / "files")
    found = {r.doc_id: r for r in token_files.token_file_index(spark, path).collect()}
    read = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for k, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert read[k] == ids.tobytes()
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_many_words_take_less_time_than_a_call_for_each():
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(token_files.default_tokenizer())
    chosen = random.Random(3)
    # Made-up words, some with marks and line ends, and a few that aren't plain in between.
    words = [" " + "".join(chosen.choices("abcdeghinorstué", k=5)) + chosen.choice(["", "", ",", ".\nThe"])
             for _ in range(40_000)] + [" 12's", " 漢字"]
    chosen.shuffle(words)
    encode = token_files._encoder(token_files.default_tokenizer()).first.encode
    begun = time.process_time()
    ids, lengths = encode(words)
    own, begun = time.process_time() - begun, time.process_time()
    expected = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert own < (time.process_time() - begun) / 2
    assert lengths.tolist() == list(map(len, expected)) and ids.tolist() == [k for one in expected for k in one]


def test_tokens_that_reach_across_the_cuts_between_words_are_not_used(tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    # A made-up vocabulary with a token that the split pattern never lets a text have.
    vocabulary = {sign: k for k, sign in enumerate(token_files._byte_signs())} | {"a.": 256, "ba": 257}
    library = tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, [("a", "."), ("b", "a")]))
    library.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    library.save(str(tmp_path / "made-up.json"))
    words = [" a.", " ba.", " ba", " b.a"]
    ids, lengths = token_files._encoder(str(tmp_path / "made-up.json")).first.encode(words)
    expected = [library.encode(word).ids for word in words]
    assert lengths.tolist() == list(map(len, expected)) and ids.tolist() == [k for one in expected for k in one]


def test_forgetting_chunks_changes_no_ids(monkeypatch):
    monkeypatch.setattr(text_chunks, "REMEMBERED_CHUNKS", 50)
    monkeypatch.setattr(text_chunks, "BYTES_AT_ONCE", 300)
    texts = pa.array(odd_texts() + _random_texts(400))
    encoder = token_files._encoder(token_files.default_tokenizer())
    forgetful = text_chunks.ChunkEncoder(encoder.first.encode).ids(texts, 2)
    monkeypatch.undo()
    assert forgetful == encoder.ids(texts, 2)


def test_empty_tables(spark, tmp_path):
    empty = documents(spark, ["a"]).limit(0)
    assert bpe.token_digests(empty).collect() == []
    token_files.write_token_files(empty, str(tmp_path / "files"))
    assert token_files.token_file_index(spark, str(tmp_path / "files")).collect() == []
