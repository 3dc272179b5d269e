"""Reading single documents from token shards."""

import io

import numpy as np
import pytest

from stormcell.llm import token_files, tokens


def ids(*numbers):
    return np.array(numbers, "<u4").tobytes()


def test_only_frames_with_wanted_documents_are_read(monkeypatch):
    out = io.BytesIO()
    writer = token_files.ShardWriter(out, frame_bytes=16)
    rows = [(None, ids(9)), *((i, ids(i, i, i)) for i in range(0, 40, 2)), (38, ids(7)), (38, ids(8, 8, 8, 8))]
    for row in rows:
        writer.add(*row)
    writer.close()
    reader, read = token_files.ShardReader(out), []
    assert list(reader) == rows
    whole = reader.frame
    monkeypatch.setattr(reader, "frame", lambda number: read.append(number) or whole(number))
    for wanted in ([4], [3], [99], [0, 20], [38]):
        read.clear()
        assert list(reader.documents(np.array(wanted))) == [r for r in rows if r[0] in wanted]
        assert len(read) <= sum(w in range(40) for w in wanted) * (3 if 38 in wanted else 1)
    assert len(reader.frames) > 8


def test_documents_are_found_across_shards(spark):
    texts = {i * 3: "word " * (i % 7) + str(i) for i in range(300)}
    manifest = token_files.write_token_files(spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string"))
    wanted = spark.createDataFrame([(i,) for i in (0, 0, 3, 4, 450, 897, 10_000, -1, None)], "doc_id long")
    encode = tokens.encoder(tokens.tokenizer_file()).encode
    got = {r.doc_id: r.ids for r in token_files.read_documents(manifest, wanted).collect()}
    assert got == {i: [*np.frombuffer(encode(texts[i]), "<u4").tolist(), 0] for i in (0, 3, 450, 897)}


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_all_names_of_s3_are_understood(scheme):
    system, path = token_files.open_folder(f"{scheme}://bucket/some/folder?region=eu-north-1")
    assert system.type_name == "s3" and path == "bucket/some/folder"
