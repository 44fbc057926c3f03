"""Insert-only Data Vault: hubs store business keys, links store relationships and satellites store history."""
