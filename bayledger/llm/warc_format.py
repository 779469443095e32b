"""Single WARC/1.1 records (ISO 28500), the keys under which they are indexed, and the files that tasks keep them in."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
_GZIP, _LEVEL = 31, 1
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_URL_REGEX = re.compile(
    r"[a-z][a-z\d+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


def target_uri(url: str | None) -> str:
    """The URL as a header can hold it: white space, control characters and non-ASCII text are percent-encoded."""
    return quote(url, safe=_URL_PUNCTUATION) if url else NO_URL


def url_key(url: str | None) -> str:
    """The index key, with the host reversed so that a site sorts together: ``com,example,blog)/path?a=1&b=2``.

    Case, scheme, user, a leading ``www``, a default port, the order of parameters and the fragment do not count. Text
    that is no such URL is its own key.
    """
    text = target_uri(url).lower()
    if not (parts := _URL_REGEX.fullmatch(text)):
        return text
    host, port, path, query = parts.groups("")
    site = ",".join(reversed(host.strip(".").split("."))) + (
        "" if port in ("", "80", "443") else f":{port}"
    )
    return f"{site}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def compress(data: bytes) -> bytes:
    """One gzip member. A file of members is a valid gzip file, and each can also be read alone."""
    return zlib.compress(data, _LEVEL, _GZIP)


def decompress(member: bytes) -> bytes:
    return zlib.decompress(member, _GZIP)


def create_file(uri: str) -> pa.NativeFile:
    system, path = _resolve_filesystem(uri)
    system.create_dir(path.rpartition("/")[0])
    return system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    system, path = _resolve_filesystem(uri)
    return system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Hadoop leaves a path unescaped and has its own names for S3. A path without a scheme is local."""
    return fs.FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )


def _record_id(*identity: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(identity))}>"


def _build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def _build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _build_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def build_info_record(file_name: str, date: str) -> bytes:
    """The record that opens an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
    }
    fields |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_record(
        fields, b"software: bayledger\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """A response with the page's ``payload``, or a revisit without it if the page names an ``original``."""
    original = page["original"]
    uri = target_uri(page["url"])
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page["page_id"], uri, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], target_uri(original["url"]), page["digest"]
            ),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    return _build_record(fields, http if original else http + page["payload"])


def parse_record(record: bytes) -> dict:
    """The fields of a record made by ``page_record``. Raises ``ValueError`` if it is cut short or altered."""
    fields, rest = _parse_header(record)
    length = int(fields["Content-Length"])
    http, payload = _parse_header(rest[:length])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == RESPONSE
    if rest[length:] != _BLANK_LINE or (
        is_response and hashlib.sha256(payload).hexdigest() != digest
    ):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "payload_bytes": len(payload) if is_response else int(http["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
