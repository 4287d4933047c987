import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from splitline.llm import encoders, jobs
from splitline.llm.shard_file import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack_ids,
    unpack_ids,
)
from splitline.llm.token_files import (
    open_shard,
    read_manifest,
    read_tokens,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    generate_text,
    stored,
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def encode_texts(name, texts):
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_packed_sample_matches_tokenizer_output(spark, sample_dir):
    docs = sorted(stored(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    ids_per_doc = [
        np.array([*ids, 1], "<u4")
        for ids in encode_texts("word_bpe_49k", [doc["text"] for doc in docs])
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, ids_per_doc)
    ]
    assert (
        sorted(map(tuple, jobs.pack_token_ids(spark, sample_dir).collect())) == expected
    )


@pytest.mark.parametrize(
    "name, end_id, bits", [("word_bpe_49k", 1, 16), ("byte_bpe_50k", 70_000, 17)]
)
def test_edge_case_rows_form_contiguous_token_stream(
    spark, rng, tmp_path, name, end_id, bits
):
    long_texts = [
        (100, generate_text(rng, 120_000)),
        (100, generate_text(rng, 120_000)),
        (101, "after them"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-4, "twice"),
        (-4, "twice"),
        *long_texts,
    ]
    output_dir = tmp_path / "token ids"
    write_tokens(
        documents(spark, rows),
        str(output_dir),
        tokenizer_file(name),
        end_id,
        shard_tokens=1000,
    )

    actual = read_tokens(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = [
        (row[0], [*ids, end_id])
        for row, ids in zip(rows, encode_texts(name, [row[1] for row in rows]))
    ]
    assert to_sorted_tuples(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_sorted_tuples(expected)

    shards = read_manifest(spark, str(output_dir)).collect()
    assert len(shards) > 1 and {
        ShardReader(open_shard(output_dir.as_uri(), row.file)).bits for row in shards
    } == {bits}
    with pytest.raises(FileExistsError):
        write_tokens(
            documents(spark, rows), str(output_dir), tokenizer_file(name), end_id
        )


def test_ignores_orphaned_shard_from_failed_task(spark, tmp_path):
    write_tokens(
        documents(spark, [(1, "kept")]),
        str(tmp_path),
        tokenizer_file("word_bpe_49k"),
        1,
    )
    (tmp_path / "shards" / "unfinished.bin").write_bytes(b"\0" * 100)
    assert read_tokens(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError):
        ShardReader(open_shard(tmp_path.as_uri(), "shards/unfinished.bin"))


def test_word_cache_does_not_change_token_ids(rng, monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_WORDS", 50)
    encoder = encoders.create_encoder(Path(tokenizer_file("word_bpe_49k")).read_text())
    assert isinstance(encoder, encoders.CachingWordEncoder)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0 ́\x00'.1aEΣİ😀",
        " ",
        " ",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20)
        ]
        assert encoder.encode(pa.array(["", *texts])[1:]).to_pylist() == encode_texts(
            "word_bpe_49k", texts
        )


def test_encoder_matches_tokenizer_on_unicode_words(rng):
    encoder = encoders.create_encoder(Path(tokenizer_file("word_bpe_49k")).read_text())
    characters = [chr(code_point) for code_point in range(0x21, 0x600)]
    suffixes = ["", "Σ", ".", '!")']
    words = [
        "".join(rng.choices(characters, k=rng.randint(1, 4))) + rng.choice(suffixes)
        for _ in range(30_000)
    ]
    assert encoder.encode(pa.array(words + characters)).to_pylist() == encode_texts(
        "word_bpe_49k", words + characters
    )


def test_uses_minimum_bit_width():
    assert [required_bit_width(n) for n in (0, 1, 2, 255, 256, 49_407)] == [
        1,
        1,
        2,
        8,
        9,
        16,
    ]
    with pytest.raises(ValueError):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_as_little_endian_bitstream(bits):
    ids = np.random.default_rng(bits).integers(1 << bits, size=200)
    packed = pack_ids(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << i * bits for i, token_id in enumerate(ids)
    )
    assert unpack_ids(packed, bits)[:200].tolist() == ids.tolist()


def test_shard_supports_random_access_reads(rng):
    ids = np.random.default_rng(0).integers(1 << 13, size=20_000)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 13)
    writer.add(pa.array([7, None]), np.array([5000, 1]), ids[:5001])
    writer.add(pa.array([9]), np.array([14_999]), ids[5001:])
    writer.close()
    assert sink.getvalue().size < 20_000 * 13 / 8 + 300

    reader = ShardReader(pa.BufferReader(sink.getvalue()))
    assert reader.doc_ids.to_pylist() == [7, None, 9] and reader.document(
        1
    ).tolist() == [ids[5000]]
    for start, stop in [
        (0, 0),
        (4096, 8192),
        (0, 20_000),
        *(sorted(rng.sample(range(20_001), 2)) for _ in range(50)),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
