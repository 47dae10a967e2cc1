"""Queries with reference SQL: library job and result key per name."""

from linkrank.plans import (
    export_jobs,
    graph_reports,
    history_reports,
    link_history,
    link_periods,
    period_rank,
    ranking,
    snapshots,
    state_jobs,
)

ORACLE_CASES = {
    "rank_latest": (ranking.rank_latest_job, ["title"]),
    "rank_as_of": (ranking.rank_as_of_job, ["title"]),
    "rank_as_of_pruned": (ranking.rank_as_of_pruned_job, ["title"]),
    "rank_as_of_first_link": (ranking.rank_as_of_first_link_job, ["title"]),
    "latest_revision": (snapshots.latest_revision_job, ["title"]),
    "revision_as_of": (snapshots.revision_as_of_job, ["title"]),
    "dangling_pages": (snapshots.dangling_pages_job, ["title"]),
    "link_edges": (graph_reports.link_edges_job, ["src", "dst"]),
    "adjacency_lists": (graph_reports.adjacency_lists_job, ["src"]),
    "out_degree": (graph_reports.out_degree_job, ["title"]),
    "in_degree": (graph_reports.in_degree_job, ["title"]),
    "backlinks": (graph_reports.backlinks_job, ["title"]),
    "red_links": (graph_reports.red_links_job, ["title"]),
    "orphan_pages": (graph_reports.orphan_pages_job, ["title"]),
    "reciprocal_links": (graph_reports.reciprocal_links_job, ["page_a", "page_b"]),
    "case_variant_titles": (graph_reports.case_variant_titles_job, ["folded"]),
    "template_usage": (graph_reports.template_usage_job, ["template"]),
    "page_edit_activity": (history_reports.page_edit_activity_job, ["title"]),
    "yearly_edit_volume": (history_reports.yearly_edit_volume_job, ["year"]),
    "duplicate_revision_rows": (history_reports.duplicate_revision_rows_job, ["rev_id"]),
    "same_time_revisions": (history_reports.same_time_revisions_job, ["title", "ts"]),
    "revision_order_conflicts": (history_reports.revision_order_conflicts_job, ["title"]),
    "recreated_titles": (history_reports.recreated_titles_job, ["title"]),
    "renamed_articles": (history_reports.renamed_articles_job, ["article_id"]),
    "link_changes": (history_reports.link_changes_job, ["rev_id"]),
    "scan_state": (state_jobs.scan_state_job, []),
    "resume_ranks": (state_jobs.resume_ranks_job, ["title"]),
    "incremental_rank_update": (state_jobs.incremental_rank_update_job, ["title"]),
    "rank_history": (ranking.rank_history_job, ["iteration", "title"]),
    "top_pages": (ranking.top_pages_job, ["position"]),
    "top_pages_latest": (ranking.top_pages_latest_job, ["position"]),
    "category_rank": (ranking.category_rank_job, ["category"]),
    "export_records": (export_jobs.export_records_job, ["rev_id"]),
    "topic_rank": (ranking.topic_rank_job, ["title"]),
    "state_round_trip": (state_jobs.state_round_trip_job, ["title"]),
    "link_lifetimes": (link_periods.link_lifetimes_job, ["src", "dst", "valid_from"]),
    "link_targets_at_edit": (link_history.link_targets_at_edit_job, ["rev_id", "link"]),
    "link_reverts": (link_history.link_reverts_job, ["rev_id"]),
    "outside_link_origins": (link_history.outside_link_origins_job, ["title", "url"]),
    "rank_over_period": (period_rank.rank_over_period_job, ["title"]),
    "score_sources": (ranking.score_sources_job, ["title", "source"]),
    "related_pages": (graph_reports.related_pages_job, ["title", "position"]),
    "rank_until_converged": (ranking.rank_until_converged_job, ["title"]),
}
