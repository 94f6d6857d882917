"""DataFrame operators: keys, dimensions, facts, marts, KPIs, dashboard queries, audits and business rules."""
