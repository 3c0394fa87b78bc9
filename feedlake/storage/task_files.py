"""Reading and publishing single files from within a task, as streams of any length."""

import codecs
import sys
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark import cloudpickle

# The task code below travels with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 1 << 20


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a URI as Hadoop writes it."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def list_file_names(files: fs.FileSystem, folder: str) -> list[str]:
    """The names of the files in a folder, which need not exist."""
    entries = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [entry.base_name for entry in entries if entry.is_file]


def read_chunks(files: fs.FileSystem, path: str) -> Iterator[str]:
    """A UTF-8 file's text, a piece at a time."""
    with files.open_input_stream(path, compression=None) as stream:
        yield from codecs.iterdecode(
            iter(lambda: stream.read(_CHUNK_BYTES), b""), "utf-8"
        )


def publish(files: fs.FileSystem, path: str, chunks: Iterable[str]) -> None:
    """Write a draft beside `path` and rename it, so that readers see the old file or the new one.

    Where a rename cannot replace a file, as on HDFS, the finished draft is copied over it.
    """
    draft = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as stream:
        for chunk in chunks:
            stream.write(chunk.encode())
    if files.type_name == "hdfs" and files.get_file_info(path).is_file:
        fs.copy_files(
            draft, path, source_filesystem=files, destination_filesystem=files
        )
        files.delete_file(draft)
    else:
        files.move(draft, path)
