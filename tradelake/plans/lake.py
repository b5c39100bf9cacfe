"""Folder layout of the lake.

Each entity has one folder per layer, named after the entity, so a load can
never write products into a folder another step reads as something else.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

SOURCE_ENTITIES = (
    "order_items",
    "customers",
    "products",
    "sellers",
    "order_headers",
    "campaigns",
    "product_campaigns",
)

SILVER_ENTITIES = ("customers", "order_items", "products", "sellers")


@dataclass(frozen=True)
class Lake:
    """Paths of one lake rooted at ``root`` (any Hadoop-compatible URI)."""

    root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def bronze(self, entity: str) -> str:
        return self._at("bronze", entity)

    def silver(self, entity: str) -> str:
        return self._at("silver", entity)

    def gold(self, report: str) -> str:
        return self._at("gold", report)

    def landing(self, entity: str = "order_items") -> str:
        return self._at("landing", entity)

    def quarantine(self, entity: str = "order_items") -> str:
        return self._at("quarantine", entity)

    def checkpoint(self, name: str) -> str:
        return self._at("_checkpoints", name)

    def staging(self, name: str) -> str:
        """A folder for one step of this run; a new run gets new folders."""
        return self._at("_staging", self.run_id, name)

    def output(self, name: str) -> str:
        """A new location for a table derived in this run (merges never overwrite their input)."""
        return self._at("derived", f"{name}-{self.run_id}")
