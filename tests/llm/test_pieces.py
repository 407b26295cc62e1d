import os
import random
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from swapmeet.llm import queries
from swapmeet.llm.pieces import decode_ids, encode_texts, load_piece_model
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


@pytest.fixture(scope="module")
def original(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def encode_and_collect(spark, texts, model) -> list:
    return (
        encode_texts(table(spark, enumerate(texts)), model)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )


def test_sample_encoding_matches_sentencepiece_and_round_trips(
    spark, data_root, original
):
    folder = f"{data_root}/sf0.01"
    encoded = (
        queries.encoded_documents(spark, folder)
        .join(queries.read_documents(spark, folder), "doc_id")
        .toArrow()
    )
    assert encoded["ids"].to_pylist() == original.encode(encoded["text"].to_pylist())
    assert all(encoded["round_trips"].to_pylist())


def test_edge_case_encoding_matches_sentencepiece(spark, model, original):
    rng = random.Random(1)
    fragments = [
        original.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(original))
    ]
    fragments += [" ", "\n", "𝒳", "ࠀ", "߷", "=", "-"] * 800
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 30_001,
        " " * 3_000,
        "=" * 999,
        "<s>a</s>",
        generate_prose(rng, 3000),
    ]
    rows = encode_and_collect(spark, texts, model)
    assert [row["ids"] for row in rows] == original.encode(
        [text or "" for text in texts]
    )
    assert [row["round_trips"] for row in rows] == [
        "▁" not in (text or "") for text in texts
    ]


@pytest.mark.parametrize(
    ("kind", "squeezes", "first_mark"),
    [("BPE", False, False), ("BPE", True, True), ("UNIGRAM", True, True)],
)
def test_encoding_with_random_vocabulary_matches_sentencepiece(
    spark, tmp_path, model_file, kind, squeezes, first_mark
):
    rng = random.Random(2)
    proto = ModelProto.FromString(model_file.read_bytes())
    del proto.pieces[259:]
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab▁", repeat=size)
    ]
    for piece in [*"ab▁", *rng.sample(ngrams, 80)]:
        proto.pieces.add(
            piece=piece,
            score=-rng.randint(1, 9) if kind == "BPE" else -rng.randint(1, 10_000),
        )
    proto.trainer_spec.model_type = TrainerSpec.ModelType.Value(kind)
    (
        proto.normalizer_spec.remove_extra_whitespaces,
        proto.normalizer_spec.add_dummy_prefix,
    ) = (squeezes, first_mark)
    (path := tmp_path / "small.model").write_bytes(proto.SerializeToString())
    reference, texts = SentencePieceProcessor(model_file=str(path)), []
    texts += [
        "".join(rng.choices("ab é", [9, 9, 4, 1], k=rng.randint(0, 40)))
        for _ in range(500)
    ]
    assert [
        row["ids"] for row in encode_and_collect(spark, texts, load_piece_model(path))
    ] == reference.encode(texts)


@pytest.mark.parametrize(
    ("rules", "squeezes", "byte_fallback"),
    [("nmt_nfkc", True, True), ("nmt_nfkc_cf", False, False), ("nfkc", True, False)],
)
def test_encoding_with_charsmap_matches_sentencepiece(
    spark, tmp_path, model_file, rules, squeezes, byte_fallback
):
    rng = random.Random(3)
    proto = ModelProto.FromString(model_file.read_bytes())
    normalizer_proto = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    )
    proto.normalizer_spec.precompiled_charsmap = (
        normalizer_proto.normalizer_spec.precompiled_charsmap
    )
    proto.normalizer_spec.remove_extra_whitespaces, proto.trainer_spec.byte_fallback = (
        squeezes,
        byte_fallback,
    )
    if not byte_fallback:
        del proto.pieces[3:259]
    (path := tmp_path / "mapping.model").write_bytes(proto.SerializeToString())

    # Cover composition (letters, accents, jamo), expansion, and replaced or removed whitespace and control characters.
    alphabet = "aeAE ▁\u0301\u0323\u0302\u0344\u1100\u1161\u11a8ｶﾞ①ﬁ㍿¨ﷺ\u00a0\u3000\u200b\t\n\x00\x01🙂𝒳ࠀ"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "".join(map(chr, range(0xD800))), "e\u0301" * 20_000]
    expected = SentencePieceProcessor(model_file=str(path)).encode(
        [text or "" for text in texts]
    )
    model = load_piece_model(path)
    assert [row["ids"] for row in encode_and_collect(spark, texts, model)] == expected
    assert [row["ids"] for row in encode_and_collect(spark, [None, ""], model)] == [
        [],
        [],
    ]


def test_rejects_model_with_user_defined_pieces(tmp_path, model_file):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.pieces.add(piece="<tool>", type=ModelProto.SentencePiece.USER_DEFINED)
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        load_piece_model(tmp_path / "other.model")


def test_decodes_edge_case_ids(spark, model, original):
    cases = [
        ([1, *original.encode("Hi 🙂ࠀ"), 2], "Hi 🙂ࠀ"),
        (None, ""),
        ([], ""),
        ([258], "\ufffd"),
    ]
    cases += [([*original.encode("a"), None, 99_999], "a ⁇  ⁇ ")]
    rows = decode_ids(
        table(spark, cases, "ids array<int>, expected string"), model
    ).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, model, original
):
    docs_df = table(
        spark, [(None, "to be", "old")] * 2, "doc_id long, text string, ids string"
    )
    assert [
        row.ids for row in encode_texts(docs_df, model).collect()
    ] == original.encode(["to be"] * 2)
    assert encode_texts(table(spark, []), model).collect() == []
