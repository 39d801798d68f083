FROM allocations
