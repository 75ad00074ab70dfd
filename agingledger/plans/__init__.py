"""The jobs' logical plans: staging, marts, reports, checks and audits."""
