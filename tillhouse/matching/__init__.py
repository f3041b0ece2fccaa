"""Entity resolution jobs that find duplicate dimension members missed by the load's exact-match keys."""
