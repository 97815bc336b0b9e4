"""The audit as one lazy plan, its report sheets and the dated report store."""
