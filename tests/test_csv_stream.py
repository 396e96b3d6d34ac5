"""Tests that the CSV stream detects every new file without holding a file index in any single process."""

from tests.builders import write_files
from tests.comparison import assert_same_rows
from yardflow.streaming.loading import stream_csv_staging
from yardflow.streaming.runner import StreamTarget


def test_checkpoint_does_not_store_source_file_names(tmp_path, store):
    source_dir = write_files(
        tmp_path / "in",
        {f"drop_{key}/5_ITEM_OOG.csv": f"ITEM_KEY\n{key}\n" for key in range(50)},
    )
    stream_csv_staging(source_dir, StreamTarget(store)).awaitTermination()
    assert_same_rows(
        store.read("item_oog").select("item_key"), [(key,) for key in range(50)]
    )
    checkpoint_contents = [
        path.read_bytes()
        for path in (tmp_path / "store/_checkpoints").rglob("*")
        if path.is_file()
    ]
    assert checkpoint_contents and not any(
        b"5_ITEM_OOG.csv" in content for content in checkpoint_contents
    )


def test_running_stream_detects_file_renamed_in_hidden_folder(tmp_path, store):
    source_dir = write_files(tmp_path / "in", {"_a/b/c/draft": "ITEM_KEY\n1\n"})
    query = stream_csv_staging(source_dir, StreamTarget(store, "0 seconds"))
    try:
        query.processAllAvailable()
        (tmp_path / "in/_a/b/c/draft").rename(tmp_path / "in/_a/b/c/5_ITEM_OOG.csv")
        # Wait twice: the first call may return after a directory listing that started before the rename.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.read("item_oog"), [(1, "_a/b/c/5_ITEM_OOG.csv")])
