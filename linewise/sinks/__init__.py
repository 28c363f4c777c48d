"""Writers: text shards, framed shards and sidecar files."""

from linewise.sinks.text import (
    FOOTER_THANKS,
    read_framed,
    write_sidecar,
    write_text_framed,
    write_text_shards,
)

__all__ = ["FOOTER_THANKS", "read_framed", "write_sidecar", "write_text_framed", "write_text_shards"]
