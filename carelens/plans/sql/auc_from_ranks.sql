(sum(midrank * outcome) - sum(outcome) * (sum(outcome) + 1) / 2)
    / nullif(sum(outcome) * sum(1 - outcome), 0)
