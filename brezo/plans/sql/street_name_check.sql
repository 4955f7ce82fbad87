SELECT count(DISTINCT {'i': id}) AS ids, count(DISTINCT {'c': carrer}) AS names,
       count(DISTINCT {'i': id, 'c': carrer}) AS pairs,
       count(DISTINCT {'i': id}) = count(DISTINCT {'c': carrer})
         AND count(DISTINCT {'c': carrer}) = count(DISTINCT {'i': id, 'c': carrer}) AS consistent
FROM street_states
