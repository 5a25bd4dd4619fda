"""Token files and packing: exact round trips against the plain tokenizer."""

import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from coursegrid.llm.common import encoder
from coursegrid.llm.packing import SequenceLimits, pack, pack_documents
from coursegrid.llm.token_files import read_token_files, token_checksums, write_token_files

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def bpe():
    return Tokenizer.from_file(BPE)


@pytest.fixture(scope="module")
def plain():
    return lambda text, end: [*bpe().encode(text or "", add_special_tokens=False).ids, end]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list("abÀíß×1é'ſs.\n\t\r \u00a0\u2003\u0085\x1c\x1f😀中<|>")), max_size=40))
def test_cached_words_give_the_ids_of_the_whole_text(text):
    ids = np.frombuffer(encoder(BPE).encode([text])[0], "<u4").tolist()
    assert ids == bpe().encode(text, add_special_tokens=False).ids


def test_added_tokens_have_one_id():
    # Texts made up for the test.
    end = "<|endoftext|>"
    texts = [end, f"one {end} two", f"a{end}{end}b  {end}\n c", f"{end[:-1]} {end[1:]} <{end}>", f" {end}", "none", ""]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(BPE).encode(texts)]
    assert found == [bpe().encode(text, add_special_tokens=False).ids for text in texts]
    assert found[0] == [50256]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<|endoftext|>", "<|", "|>", " ", "  ", "\n", "it's", "word", "é", "7"]), max_size=12))
def test_added_tokens_among_words_give_the_ids_of_the_whole_text(parts):
    text = "".join(parts)
    ids = np.frombuffer(encoder(BPE).encode([text])[0], "<u4").tolist()
    assert ids == bpe().encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("change", ["normalizer", "pre_tokenizer", "prefix"])
def test_other_tokenizers_encode_whole_texts(tmp_path, change):
    tokenizer = Tokenizer.from_file(BPE)
    if change == "normalizer":
        tokenizer.normalizer = normalizers.Lowercase()
    else:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=change == "prefix", use_regex=change == "prefix")
    tokenizer.save(str(tmp_path / "other.json"))
    texts = ["The QUICK brown Fox", " it's 12 o'clock", "", "of the end of the line"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(str(tmp_path / "other.json")).encode(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert not encoder(BPE)._whole


@pytest.mark.parametrize("limit", ["tokens", "segments", "loss_tokens"])
def test_limits_below_one_are_refused(limit):
    with pytest.raises(ValueError):
        SequenceLimits(**{limit: 0})


@pytest.mark.parametrize("table", ["corpus", "odd_documents", "no_documents"])
def test_token_files_give_back_every_document(spark, request, plain, table, tmp_path):
    documents = request.getfixturevalue(table)
    path = write_token_files(documents, str(tmp_path / "ids"), BPE, end_id=2)
    rows = documents.select("doc_id", "text").collect()
    rows.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    expected, start = [], 0
    for row in rows:
        ids = plain(row.text, 2)
        expected.append((row.doc_id, start, len(ids), ids))
        start += len(ids)
    found = read_token_files(spark, path)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected
    sums = {r.start: r.ids_crc32 for r in token_checksums(found).collect()}
    assert sums == {start: zlib.crc32(np.array(ids, "<u4").tobytes()) for _, start, _, ids in expected}


def test_metadata_is_read_without_the_ids(spark, corpus, tmp_path):
    path = write_token_files(corpus, str(tmp_path / "ids"), BPE, end_id=2)
    plan = read_token_files(spark, path).select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "ids:array" not in plan


@pytest.mark.parametrize("table", ["corpus", "odd_documents", "no_documents"])
def test_every_token_lies_in_one_piece(request, plain, table):
    documents = request.getfixturevalue(table)
    texts = defaultdict(list)
    for row in documents.select("doc_id", "text").collect():
        texts[row.doc_id].append(plain(row.text, 0))
    sequences, covered = defaultdict(list), defaultdict(list)
    for piece in pack_documents(documents, BPE, end_id=0).collect():
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        part = [t[piece.start : piece.start + piece.length] for t in texts[piece.doc_id] if len(t) == piece.doc_tokens]
        assert piece.ids_crc32 in {zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in part}
        covered[piece.doc_id].append(piece.length)
    assert {k: sum(v) for k, v in covered.items()} == {k: sum(map(len, v)) for k, v in texts.items()}
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
        padding += 0 if end & (end - 1) == 0 else 1024 - end
    assert padding == 0


def test_prompts_bear_no_loss(spark, plain):
    # Prompts and answers made up for the test.
    rows = [(i, f"Add {i} and {i} " * (i % 9), f"It makes {2 * i}. " * (i % 5)) for i in range(80)] + [(80, None, "alone"), (81, "alone", None), (82, None, None)]
    limits = SequenceLimits(tokens=256, segments=16, loss_tokens=40)
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string").coalesce(1)
    ids = {i: (plain(asked, 0)[:-1], plain(text, 0)) for i, asked, text in rows}
    used, covered = defaultdict(lambda: [0, 0, 0]), defaultdict(int)
    for piece in pack_documents(examples, BPE, end_id=0, limits=limits, prompt="question").collect():
        asked, answer = ids[piece.doc_id]
        end = piece.start + piece.length
        assert piece.doc_tokens == len(asked + answer)
        assert piece.ids_crc32 == zlib.crc32(np.array((asked + answer)[piece.start : end], "<u4").tobytes())
        covered[piece.doc_id] += piece.length
        for i, n in enumerate((piece.length, 1, max(0, end - max(piece.start, len(asked))))):
            used[piece.sequence_id][i] += n
    assert covered == {i: len(asked + answer) for i, (asked, answer) in ids.items()}
    assert all(t <= 256 and s <= 16 and loss <= 40 for t, s, loss in used.values())
    assert max(t for t, *_ in used.values()) > 40


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(0, 300)), max_size=40))
def test_packing_keeps_all_limits(examples):
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    tokens, loss = (np.array(c, np.int64) for c in (zip(*examples) if examples else ((), ())))
    loss = np.minimum(tokens, loss)
    placed, sequences = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for example, start, length, sequence, offset in pack(tokens, loss, limits).tolist():
        assert length > 0 and offset == sequences[sequence][0]
        placed[example].append((start, length))
        answer = tokens[example] - loss[example]
        for i, used in enumerate((length, 1, max(0, start + length - max(start, answer)))):
            sequences[sequence][i] += used
    assert all(t <= 128 and s <= 4 and a <= 48 for t, s, a in sequences.values())
    for example, size in enumerate(tokens.tolist()):
        end = 0
        for start, length in sorted(placed[example]):
            assert start == end
            end += length
        assert end == size
