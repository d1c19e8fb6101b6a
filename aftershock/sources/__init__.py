"""Reading extracts, generating calendars, writing reports and keyed tables."""
