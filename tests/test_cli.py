"""The command line lists every job and runs one."""

from __future__ import annotations

from forumlens.cli import available_jobs


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ["user_features", "upvote_decay", "top_user_model", "extract_all_dumps", "stream_user_features"]:
        assert name in jobs
    assert "dump_posts_and_users" not in jobs
