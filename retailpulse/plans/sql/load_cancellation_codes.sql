-- The refreshed 'cancellation_codes' lookup table.
SELECT "code", "reason_for_cancellation", "is_triggers_rto", "by", "attributed_to", "whether_applicable_for_part_cancel", "sorting" FROM {lookup_cancellation_codes}
