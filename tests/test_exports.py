"""Every export job writes readable output; label-store versions are idempotent."""

from __future__ import annotations

import glob

from forgetrail.plans import exports


def test_all_exports_write(spark, data_root, tmp_path):
    root = str(data_root / "sf0.001")
    out = str(tmp_path / "out")
    exports.run_exports(spark, root, out)
    for name in exports.EXPORTS:
        files = [p for p in glob.glob(f"{out}/{name}/**/*", recursive=True) if "part-" in p]
        assert files, name
    lifecycle_dirs = glob.glob(f"{out}/issue_lifecycle/repository=*")
    assert lifecycle_dirs
    header = open(sorted(glob.glob(f"{out}/issue_lifecycle_enriched/part-*"))[0], encoding="utf-8").readline().strip()
    assert header.startswith('"repository_owner";"repository_url"')


def test_label_stores_grow_once(spark, data_root, tmp_path):
    root = str(data_root / "sf0.01")
    for extend in (exports.extend_label_store, exports.append_page_labels):
        store, sizes = str(tmp_path / extend.__name__), []
        for _ in range(2):
            extend(spark, root, store)
            sizes.append(spark.read.parquet(store).count())
        assert sizes[0] == sizes[1] > 0


def test_label_store_merge_is_idempotent(spark, data_root, tmp_path):
    from forgetrail.operators import labels
    from forgetrail.plans import enrichment
    from forgetrail.plans.common import events

    root = str(data_root / "sf0.01")
    merged = enrichment.label_store_merge(spark, root)
    ev = events(spark, root, "IssuesEvent")
    stored = merged.drop("source")
    api = labels.issue_labels_from_api(spark.read.parquet(f"{root}/api_responses.parquet"))
    again = labels.label_store_merge(ev, stored, api, stored.limit(0))
    assert again.count() == merged.count()
    assert merged.groupBy("issue").count().filter("count > 1").join(
        spark.read.parquet(f"{root}/issue_labels.parquet").select("issue").distinct(), "issue", "left_anti"
    ).count() == 0


def test_command_line_lists_and_exports(spark, data_root, tmp_path, capsys):
    from forgetrail.__main__ import main

    assert main(["list"]) == 0
    assert "issue_lifecycle" in capsys.readouterr().out.split()
    out = str(tmp_path / "cli")
    assert main(["export", str(data_root / "sf0.001"), out, "push_log", "developer_skills"]) == 0
    assert glob.glob(f"{out}/push_log/part-*") and glob.glob(f"{out}/developer_skills/part-*")
