"""JPEG and TIFF header validation for problems that the JVM's decoders do not report."""

import struct

JPEG_SIGNATURE = b"\xff\xd8\xff"
# Maps each TIFF signature to its byte order.
TIFF_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
_START_OF_SCAN = b"\xff\xda"
_END_OF_IMAGE = b"\xff\xd9"
_BITS_PER_SAMPLE = 258


def find_header_error(content: bytes) -> str | None:
    """Return an error message if the file should not be decoded, otherwise None.

    The JVM silently pads truncated JPEGs with grey and truncates samples wider than 8 bits to one byte.
    """
    try:
        if content.startswith(JPEG_SIGNATURE):
            return _find_jpeg_error(content)
        return _find_tiff_error(content) if content[:4] in TIFF_BYTE_ORDERS else None
    except struct.error:
        return "file is cut off"


def _find_jpeg_error(content: bytes) -> str | None:
    # Skip the header segments first, because an embedded thumbnail has its own end-of-image marker.
    offset = 2
    while not content.startswith(_START_OF_SCAN, offset):
        is_padding = content.startswith(b"\xff\xff", offset)
        offset += (
            1 if is_padding else 2 + struct.unpack_from(">H", content, offset + 2)[0]
        )
    return None if content.find(_END_OF_IMAGE, offset) > 0 else "file is cut off"


def _find_tiff_error(content: bytes) -> str | None:
    def read_uint(fmt: str, offset: int) -> int:
        return struct.unpack_from(TIFF_BYTE_ORDERS[content[:4]] + fmt, content, offset)[
            0
        ]

    ifd_offset = read_uint("I", 4)
    for entry in range(
        ifd_offset + 2, ifd_offset + 2 + 12 * read_uint("H", ifd_offset), 12
    ):
        if read_uint("H", entry) == _BITS_PER_SAMPLE:
            bits = read_uint(
                "H",
                (
                    entry + 8
                    if read_uint("I", entry + 4) <= 2
                    else read_uint("I", entry + 8)
                ),
            )
            return (
                f"TIFF with {bits} bits per sample instead of 8" if bits > 8 else None
            )
    return None
