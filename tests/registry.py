"""The queries under test, by name."""

from cardledger.plans import (
    authorization, cards, debts, exposure, history, latency, ledger, publishing, reports, requests, statements, takeover,
    topics,
)

BATCH = {
    "authorize_sequential": authorization.authorize_sequential,
    "authorize_purchases_snapshot": authorization.authorize_purchases_snapshot,
    "decline_reason_summary": reports.decline_reason_summary,
    "stage_audit": reports.stage_audit,
    "card_utilization": reports.card_utilization,
    "monthly_card_activity": reports.monthly_card_activity,
    "daily_purchase_volume": reports.daily_purchase_volume,
    "daily_hot_cards": reports.daily_hot_cards,
    "top_spending_cards": reports.top_spending_cards,
    "card_activity_profile": reports.card_activity_profile,
    "snapshot_vs_sequential": reports.snapshot_vs_sequential,
    "reconcile_live_decisions": reports.reconcile_live_decisions,
    "redelivery_report": reports.redelivery_report,
    "late_purchase_report": reports.late_purchase_report,
    "limit_change_audit": reports.limit_change_audit,
    "dedupe_redeliveries": reports.dedupe_redeliveries,
    "latest_limits": cards.latest_limits,
    "latest_balances": cards.latest_balances,
    "list_cards": cards.list_cards,
    "card_integrity_audit": cards.card_integrity_audit,
    "idle_cards": cards.idle_cards,
    "card_state_asof": cards.card_state_asof,
    "merge_card_state": cards.merge_card_state,
    "card_exists": cards.card_exists,
    "lookup_balances": cards.lookup_balances,
    "lookup_limits": cards.lookup_limits,
    "lookup_card_info": cards.lookup_card_info,
    "unknown_card_attempts": cards.unknown_card_attempts,
    "build_purchase_history": history.build_purchase_history,
    "list_purchases": history.list_purchases,
    "ordered_history": history.ordered_history,
    "lookup_card_purchases": history.lookup_card_purchases,
    "serve_card_queries": history.serve_card_queries,
    "lookup_miss_rate": history.lookup_miss_rate,
    "update_balances": ledger.update_balances,
    "current_balances": ledger.current_balances,
    "join_state_asof": ledger.join_state_asof,
    "replay_ledger": ledger.replay_ledger,
    "over_limit_cards": ledger.over_limit_cards,
    "card_ledger_summary": ledger.card_ledger_summary,
    "post_accepted_purchases": ledger.post_accepted_purchases,
    "process_purchase_requests": requests.process_purchase_requests,
    "live_overspend_report": exposure.live_overspend_report,
    "backtest_limits": exposure.backtest_limits,
    "daily_exposure": debts.daily_exposure,
    "debt_aging": debts.debt_aging,
    "take_over_live_ledger": takeover.take_over_live_ledger,
    "card_statement": statements.card_statement,
    "decision_latency_report": latency.decision_latency_report,
    "publish_ledger_topics": publishing.publish_ledger_topics,
    "event_log_scan": topics.event_log_scan,
    "event_log_sink": topics.event_log_sink,
}
