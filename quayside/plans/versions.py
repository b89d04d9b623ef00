"""Several tables published at once, as versions.

Each version is a run of its own, so its tables lie in a namespace that no other version touches. A
catalog run lists the versions. A load becomes a version with one change of that list, after
all its tables are stored, published and named in its manifest. A reader asks the list once and then
reads tables of one version only; a load that broke off is in no list. One load at a time may publish to a catalog.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans.run import Resource, Run

_VERSION = "quayside.version."


def versions(catalog: Run) -> dict[int, Run]:
    """All versions by number, the newest last."""
    listed = {int(k[len(_VERSION):]): v for k, v in catalog.properties().items() if k.startswith(_VERSION)}
    return {n: Run.attach(catalog.spark, listed[n], catalog.folder) for n in sorted(listed)}


def publish_version(catalog: Run, resources: Iterable[Resource]) -> int:
    """Load and publish all resources as the next version and return its number."""
    resources = list(resources)
    run, names = Run.start(catalog.spark, catalog.folder), [r.name for r in resources]
    run.load(resources)
    run.publish(names)
    number = max(versions(catalog), default=0) + 1
    run.emit_manifest(names, version=number)
    catalog.set_property(f"{_VERSION}{number}", run.namespace)
    return number


def snapshot(catalog: Run, version: int | None = None) -> Run:
    """The tables of one version, by default the newest; they stay the same however many versions follow."""
    known = versions(catalog)
    if not known or version not in (None, *known):
        raise KeyError(f"{catalog.namespace} has no version {version or ''}".rstrip())
    return known[version or max(known)]


def version_report(catalog: Run) -> DataFrame:
    """Rows of each table of each version, as read back, and whether readers get that version by default."""
    current, parts = snapshot(catalog).namespace, []
    for number, run in versions(catalog).items():
        for name in run.manifest()["tables"]:
            parts.append(run.table(name).agg(
                F.lit(number).alias("version"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                F.lit(run.namespace == current).alias("current")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
