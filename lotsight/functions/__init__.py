"""Column expressions shared by the plans: exact money, expiry fields, risk bands, ids."""
