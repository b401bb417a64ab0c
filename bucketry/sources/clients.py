"""Clients of S3 and Azure Blob Storage that carry user metadata, one per task.

They use the services' own packages (``boto3``, ``azure-storage-blob``) where those are installed.
Both publish an object in one step: a put or a multi-part upload that breaks off leaves the object that
was there before, and its metadata appears with its content.

All stores share these verbs: ``head`` (size and metadata of a key), ``get`` (the content too), ``put``, ``copy_within``
(a copy made by the service), ``delete``, and ``start``, ``put_part``, ``finish`` and ``abandon`` for
objects that several tasks write in parts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import chain

CHUNK = 8 << 20
# One request copies at most this much; larger objects are copied in parts.
COPY_AT_ONCE = 5 << 30
PAGE_KEYS = 1000


def in_parts(chunks: Iterable[bytes], size: int = CHUNK) -> Iterator[bytes]:
    """The same bytes in pieces of exactly ``size``, but for the last."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while len(held) >= size:
            yield bytes(held[:size])
            del held[:size]
    if held:
        yield bytes(held)


class S3Store:
    """A bucket of S3 or a compatible service, through a ``boto3`` client."""

    def __init__(self, client, root: str):
        self.client = client
        self.name, _, folder = root.partition("/")
        self.folder = folder and folder + "/"

    def _of(self, key: str) -> dict:
        return {"Bucket": self.name, "Key": self.folder + key}

    def _missing(self, exc: Exception) -> bool:
        return getattr(exc, "response", {}).get("Error", {}).get("Code") in ("NoSuchKey", "404", "NotFound")

    def _ask(self, verb, **request):
        try:
            return verb(**request)
        except Exception as exc:
            if self._missing(exc):
                raise FileNotFoundError(request["Key"]) from exc
            raise

    def head(self, key: str) -> tuple[int, dict]:
        found = self._ask(self.client.head_object, **self._of(key))
        return found["ContentLength"], found["Metadata"]

    def get(self, key: str, start: int = 0, length: int | None = None) -> tuple[int, dict, Iterator[bytes]]:
        wanted = {} if length is None and not start else {"Range": f"bytes={start}-{'' if length is None else start + length - 1}"}
        found = self._ask(self.client.get_object, **self._of(key), **wanted)
        return found["ContentLength"], found["Metadata"], found["Body"].iter_chunks(CHUNK)

    def put(self, key: str, chunks: Iterable[bytes], metadata: dict | None, replace: bool = True) -> int:
        only_new = {} if replace else {"IfNoneMatch": "*"}
        parts = in_parts(chunks)
        first, second = next(parts, b""), next(parts, None)
        if second is None:
            self.client.put_object(**self._of(key), Body=first, Metadata=metadata or {}, **only_new)
            return len(first)
        upload, written, tags = self.start(key, metadata, None), 0, []
        try:
            for number, part in enumerate(chain((first, second), parts)):
                tags.append(self.put_part(key, upload, number, 0, [part]))
                written += len(part)
            self.finish(key, upload, tags, replace)
        except BaseException:
            self.abandon(key, upload)
            raise
        return written

    def start(self, key: str, metadata: dict | None, size: int | None) -> str:
        return self.client.create_multipart_upload(**self._of(key), Metadata=metadata or {})["UploadId"]

    def put_part(self, key: str, upload: str, number: int, offset: int, chunks: Iterable[bytes]) -> str:
        return self.client.upload_part(**self._of(key), UploadId=upload, PartNumber=number + 1, Body=b"".join(chunks))["ETag"]

    def finish(self, key: str, upload: str, tags: list[str], replace: bool = True) -> None:
        parts = [{"PartNumber": number + 1, "ETag": tag} for number, tag in enumerate(tags)]
        only_new = {} if replace else {"IfNoneMatch": "*"}
        self.client.complete_multipart_upload(**self._of(key), UploadId=upload, MultipartUpload={"Parts": parts}, **only_new)

    def abandon(self, key: str, upload: str) -> None:
        self.client.abort_multipart_upload(**self._of(key), UploadId=upload)

    def copy_within(self, key: str, origin: S3Store) -> int:
        source = origin._of(key)
        found = self._ask(self.client.head_object, **source)
        size = found["ContentLength"]
        if size <= COPY_AT_ONCE:
            self.client.copy_object(**self._of(key), CopySource=source)
            return size
        upload = self.start(key, found["Metadata"], size)
        try:
            tags = []
            for number, start in enumerate(range(0, size, COPY_AT_ONCE)):
                part = {"CopySourceRange": f"bytes={start}-{min(start + COPY_AT_ONCE, size) - 1}", "PartNumber": number + 1}
                copied = self.client.upload_part_copy(**self._of(key), CopySource=source, UploadId=upload, **part)
                tags.append(copied["CopyPartResult"]["ETag"])
            self.finish(key, upload, tags)
        except BaseException:
            self.abandon(key, upload)
            raise
        return size

    def delete(self, key: str) -> None:
        self.client.delete_object(**self._of(key))

    def page(self, after: str) -> list[tuple[str, int]]:
        """Key and size of the next objects after a key, in code-point order; none at the end."""
        request = {"Bucket": self.name, "Prefix": self.folder, "MaxKeys": PAGE_KEYS}
        found = self.client.list_objects_v2(**request, StartAfter=self.folder + after)
        return [(entry["Key"][len(self.folder) :], entry["Size"]) for entry in found.get("Contents", [])]


class AzureStore:
    """A container of Azure Blob Storage, through a ``ContainerClient``."""

    def __init__(self, client, root: str):
        self.client = client
        _, _, folder = root.partition("/")
        self.folder = folder and folder + "/"

    def _blob(self, key: str):
        return self.client.get_blob_client(self.folder + key)

    def _ask(self, verb, key: str, **request):
        try:
            return verb(**request)
        except Exception as exc:
            if getattr(exc, "status_code", None) == 404:
                raise FileNotFoundError(key) from exc
            raise

    def head(self, key: str) -> tuple[int, dict]:
        found = self._ask(self._blob(key).get_blob_properties, key)
        return found.size, dict(found.metadata or {})

    def get(self, key: str, start: int = 0, length: int | None = None) -> tuple[int, dict, Iterator[bytes]]:
        wanted = {"offset": start, "length": length} if start or length is not None else {}
        found = self._ask(self._blob(key).download_blob, key, **wanted)
        return found.size, dict(found.properties.metadata or {}), found.chunks()

    def put(self, key: str, chunks: Iterable[bytes], metadata: dict | None, replace: bool = True) -> int:
        # Staged blocks stay invisible until they are committed; the service drops those that never are.
        written, tags = 0, []
        for number, part in enumerate(in_parts(chunks)):
            tags.append(self.put_part(key, "", number, 0, [part]))
            written += len(part)
        self._commit(key, tags, metadata, replace)
        return written

    def start(self, key: str, metadata: dict | None, size: int | None) -> str:
        raise NotImplementedError("blocks of one blob are committed with their metadata by a single task")

    def put_part(self, key: str, upload: str, number: int, offset: int, chunks: Iterable[bytes]) -> str:
        tag = base64.b64encode(b"%010d" % number).decode()
        self._blob(key).stage_block(tag, b"".join(chunks))
        return tag

    def _commit(self, key: str, tags: list[str], metadata: dict | None, replace: bool) -> None:
        from azure.core import MatchConditions
        from azure.storage.blob import BlobBlock

        only_new = {} if replace else {"match_condition": MatchConditions.IfMissing}
        self._blob(key).commit_block_list([BlobBlock(tag) for tag in tags], metadata=metadata or {}, **only_new)

    def copy_within(self, key: str, origin: AzureStore) -> int:
        size, metadata, chunks = origin.get(key)
        return self.put(key, chunks, metadata)

    def delete(self, key: str) -> None:
        try:
            self._ask(self._blob(key).delete_blob, key)
        except FileNotFoundError:
            return


def connect_s3(root: str, options: dict) -> S3Store | None:
    """A store from the options of ``pyarrow.fs.S3FileSystem``; None without ``boto3``."""
    try:
        import boto3
    except ModuleNotFoundError:
        return None
    endpoint = options.get("endpoint_override")
    if endpoint and "://" not in endpoint:
        endpoint = f"{options.get('scheme', 'https')}://{endpoint}"
    names = {"access_key": "aws_access_key_id", "secret_key": "aws_secret_access_key", "session_token": "aws_session_token", "region": "region_name"}
    return S3Store(boto3.client("s3", endpoint_url=endpoint, **{names[k]: v for k, v in options.items() if k in names}), root)


def connect_azure(root: str, options: dict) -> AzureStore | None:
    """A store from the options of ``pyarrow.fs.AzureFileSystem``; None without ``azure-storage-blob``."""
    try:
        from azure.storage.blob import ContainerClient
    except ModuleNotFoundError:
        return None
    account = options["account_name"]
    authority = options.get("blob_storage_authority", ".blob.core.windows.net")
    url = f"{options.get('blob_storage_scheme', 'https')}://{account}{authority}"
    secret = options.get("account_key") or options.get("sas_token")
    return AzureStore(ContainerClient(url, root.partition("/")[0], credential=secret), root)
