"""Loading, storage, lookups and analytics for the guest, listing and host graph."""
