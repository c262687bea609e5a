"""Path helpers that work for plain paths and URIs alike."""

from __future__ import annotations


def join_path(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
