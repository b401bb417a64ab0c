"""The cloud reader, writer and copier, driven through the client for local files."""

import gzip
import os

import pyarrow as pa
import pyarrow.fs as pafs
import pytest

from bucketry.sources import clients


@pytest.fixture()
def buckets(scratch_dir):
    made = []
    for name in ("origin", "dest"):
        os.makedirs(f"{scratch_dir}/{name}")
        made.append(f"s3:/{scratch_dir}/{name}")
    return made


def _keys(*keys):
    return [pa.RecordBatch.from_pydict({"key": list(keys)})]


def _put(bucket, key, data):
    with open(f"{bucket.root}/{key}", "wb") as f:
        f.write(data)


def _rows(batches):
    return [row for batch in batches for row in batch.to_pylist()]


class FakeS3:
    """The requests of an S3 client that the library makes, answered from a dictionary."""

    def __init__(self, objects=()):
        self.objects, self.uploads = dict(objects), {}

    def _found(self, key):
        if key not in self.objects:
            error = OSError("no such key")
            error.response = {"Error": {"Code": "NoSuchKey"}}
            raise error
        return self.objects[key]

    def get_object(self, Bucket, Key, Range=None):
        data, metadata = self._found(Key)
        if Range:
            first, last = Range.removeprefix("bytes=").split("-")
            data = data[int(first) : int(last) + 1 if last else None]
        body = type("Body", (), {"iter_chunks": lambda _, size: (data[i : i + size] for i in range(0, len(data), size))})()
        return {"ContentLength": len(data), "Metadata": dict(metadata), "Body": body}

    def head_object(self, Bucket, Key):
        data, metadata = self._found(Key)
        return {"ContentLength": len(data), "Metadata": dict(metadata)}

    def put_object(self, Bucket, Key, Body, Metadata, IfNoneMatch=None):
        if IfNoneMatch and Key in self.objects:
            raise OSError("PreconditionFailed")
        self.objects[Key] = (Body, Metadata)

    def create_multipart_upload(self, Bucket, Key, Metadata):
        self.uploads[str(len(self.uploads))] = ({}, Metadata)
        return {"UploadId": str(len(self.uploads) - 1)}

    def upload_part(self, Bucket, Key, UploadId, PartNumber, Body):
        self.uploads[UploadId][0][PartNumber] = Body
        return {"ETag": f"tag{PartNumber}"}

    def upload_part_copy(self, Bucket, Key, CopySource, UploadId, PartNumber, CopySourceRange):
        first, last = CopySourceRange.removeprefix("bytes=").split("-")
        data = self.objects[CopySource["Key"]][0][int(first) : int(last) + 1]
        return {"CopyPartResult": self.upload_part(Bucket, Key, UploadId, PartNumber, data)}

    def complete_multipart_upload(self, Bucket, Key, UploadId, MultipartUpload, IfNoneMatch=None):
        parts, metadata = self.uploads.pop(UploadId)
        assert MultipartUpload["Parts"] == [{"PartNumber": n, "ETag": f"tag{n}"} for n in sorted(parts)]
        self.put_object(Bucket, Key, b"".join(parts[n] for n in sorted(parts)), metadata, IfNoneMatch)

    def abort_multipart_upload(self, Bucket, Key, UploadId):
        del self.uploads[UploadId]

    def copy_object(self, Bucket, Key, CopySource):
        self.objects[Key] = self._found(CopySource["Key"])

    def delete_object(self, Bucket, Key):
        self.objects.pop(Key, None)

    def list_objects_v2(self, Bucket, Prefix, MaxKeys, StartAfter):
        keys = sorted(k for k in self.objects if k.startswith(Prefix) and k > StartAfter)[:7]
        return {"Contents": [{"Key": k, "Size": len(self.objects[k][0])} for k in keys]} if keys else {}


def test_large_objects_are_copied_within_a_service_in_parts(monkeypatch):
    monkeypatch.setattr(clients, "COPY_AT_ONCE", 4)
    fake = FakeS3({"k": (b"0123456789", {"a": "b"})})
    here, there = clients.S3Store(fake, "one"), clients.S3Store(fake, "two/copy")
    assert there.copy_within("k", here) == 10
    assert fake.objects["copy/k"] == (b"0123456789", {"a": "b"})
