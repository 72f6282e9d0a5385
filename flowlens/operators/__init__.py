"""DataFrame transforms: validation, legs, roll-ups, histories, audits, reports."""
