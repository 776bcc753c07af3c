import os
import random
import struct
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from ledgerlake.llm.token_files import TokenFile, WordTokenizer, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_whole_texts_do(tokenizer_file):
    library, rng = Tokenizer.from_file(tokenizer_file), random.Random(3)
    own = WordTokenizer(library.to_str(), words_kept=300)
    for _ in range(4000):
        letters = rng.choice(["ab ", "a\x01! ", "aA' s", "éèaou ñ", "日本語", "0123 \n\t", "́ab👍🏽 ", "Σσς ΑΒ", "a \n\x1c\x85　\xa0"])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 30)))
        assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_files_return_every_document_in_order(spark, tokenizer_file, tmp_path):
    library = Tokenizer.from_file(tokenizer_file)
    rows = [(i * 7, f"word{i} the {'long ' * (i % 40)}", "x") for i in range(300)]
    rows += [(-5, None, "y"), (-4, "", "y"), (None, "no id", None), (7, "word1 again", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    files = write_token_files(table, tokenizer_file, f"file://{tmp_path}", end_id=2)
    found = sorted(read_token_files(files).collect(), key=lambda row: row["start"])
    start = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(row) == (doc_id, start, len(ids), checksum)
        start += len(ids)
    path = next(row["path"] for row in files.collect() if row["part"] is not None)
    file = TokenFile(path)
    wanted = int(file.doc_ids[-1])
    assert file.ids(wanted)[-1] == 2


def test_any_zstandard_reader_can_read_a_file_and_damage_is_found(spark, tokenizer_file, tmp_path):
    table = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    path = write_token_files(table.coalesce(1), tokenizer_file, f"file://{tmp_path}", end_id=2).first()["path"]
    name = path.removeprefix("file:").replace("//", "/")
    with open(name, "rb") as file:
        content = file.read()
    plain = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert len(plain) % 4 == 0 and plain.endswith(struct.pack("<I", 2))
    broken = tmp_path / "broken.zst"
    broken.write_bytes(bytes([*content[:12], content[12] ^ 1]) + content[13:])
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFile(str(broken)).frame(0)


def test_an_empty_table_writes_no_file(spark, tokenizer_file, tmp_path):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(table, tokenizer_file, str(tmp_path), 2)).count() == 0
